-- Subscribers of each viewing day, per plan and for 'all', and those of them who watched that day.
WITH d AS (SELECT DISTINCT cd::DATE AS ds FROM daily_watch),
s AS (
  SELECT hid, coalesce(lower(trim(plan)), 'unknown') AS plan, timezone('UTC', sub_start_time)::DATE AS a,
    coalesce(timezone('UTC', sub_end_time)::DATE, DATE '9999-12-31') AS b
  FROM subscriptions WHERE hid IS NOT NULL AND (sub_end_time IS NULL OR sub_end_time >= sub_start_time)
), c AS (
  SELECT DISTINCT ds, unnest([plan, 'all']) AS plan, hid FROM d JOIN s ON ds BETWEEN a AND b
), w AS (SELECT DISTINCT dw_p_id AS hid, cd::DATE AS ds, true AS watched FROM daily_watch WHERE dw_p_id IS NOT NULL)
SELECT ds, plan, count(*) AS subscribers, count(watched) AS active, count(watched) / count(*) AS active_share
FROM c LEFT JOIN w USING (ds, hid) GROUP BY ds, plan
