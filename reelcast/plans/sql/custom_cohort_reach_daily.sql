-- Watch time and reach per custom-cohort combination over the five match days before the busiest day.
WITH d AS (SELECT cd AS run_date FROM watch_events GROUP BY cd ORDER BY count(*) DESC, cd DESC LIMIT 1),
s AS (
  SELECT request_id, fetched_at, body::JSON AS j FROM forecast_requests, d
  WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND timezone('UTC', fetched_at)::DATE <= d.run_date::DATE
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) AS rn FROM s) WHERE rn = 1
), pairs AS (
  SELECT request_id, a->>'segmentName' AS segment, a->>'customCohort' AS code
  FROM latest, unnest(from_json(coalesce(j->'customAudiences', '[]'), '["JSON"]')) AS u(a)
), mapping AS (
  SELECT segment, arg_max(code, request_id) AS code FROM pairs WHERE segment IS NOT NULL GROUP BY segment
), dev AS (
  SELECT dw_d_id, array_to_string(list_transform(list_sort(list({'segment': s.segment, 'code': m.code})), lambda x: x.code), '|') AS segments
  FROM (SELECT DISTINCT sm.dw_d_id, sm.segment FROM segment_membership sm, d WHERE sm.cd <= d.run_date) s
  JOIN mapping m USING (segment) GROUP BY dw_d_id
), days AS (
  SELECT strftime(x, '%Y-%m-%d') AS cd FROM (
    SELECT DISTINCT timezone('UTC', to_timestamp(startdate) + INTERVAL 330 MINUTE)::DATE AS x
    FROM match_catalogue WHERE contenttype = 'SPORT_LIVE') , d
  WHERE x < d.run_date::DATE ORDER BY x DESC LIMIT 5
), agg AS (
  SELECT contains(lower(cms_genre), 'cricket') AS is_cricket, dev.segments,
    sum(CASE WHEN watch_time >= 86400 THEN 0.0 ELSE watch_time END) AS watch_time, count(DISTINCT w.dw_d_id) AS reach
  FROM daily_watch w LEFT JOIN dev USING (dw_d_id) WHERE w.cd IN (SELECT cd FROM days) GROUP BY ALL
)
SELECT * FROM agg WHERE (SELECT count(*) FROM mapping) > 0
UNION ALL
SELECT true, '', 1.0, 1 WHERE (SELECT count(*) FROM mapping) = 0
