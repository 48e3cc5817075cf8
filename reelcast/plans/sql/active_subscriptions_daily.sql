-- Distinct accounts whose subscription covers each date, per plan and for 'all'.
WITH s AS (
  SELECT hid, coalesce(lower(trim(plan)), 'unknown') AS plan, timezone('UTC', sub_start_time)::DATE AS a,
    coalesce(timezone('UTC', sub_end_time)::DATE, DATE '2024-12-31') AS b
  FROM subscriptions WHERE hid IS NOT NULL AND (sub_end_time IS NULL OR sub_end_time >= sub_start_time)
), d AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS ds),
c AS (SELECT d.ds, s.plan, s.hid FROM d JOIN s ON d.ds BETWEEN s.a AND s.b)
SELECT ds, plan, count(DISTINCT hid) AS subscribers FROM c GROUP BY ALL
UNION ALL
SELECT ds, 'all', count(DISTINCT hid) FROM c GROUP BY ds
