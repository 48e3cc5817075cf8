-- Concurrent devices per live content and UTC minute from accepted (not late) heartbeats.
WITH live AS (
  SELECT DISTINCT contentid AS content_id FROM match_catalogue
  WHERE lower(gamename) = 'cricket' AND NOT hidden AND NOT deleted AND NOT replay AND NOT highlight
    AND title IS NOT NULL AND lower(title) LIKE '% vs %'
    AND NOT (lower(title) LIKE '%mock%' OR lower(title) LIKE '%test%' OR lower(title) LIKE '%warm-up%' OR lower(title) LIKE '%warm up%')
), w AS (
  SELECT *, max(timestamp) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prev_max
  FROM watch_events
), v AS (
  SELECT dw_d_id, content_id,
    coalesce(floor(ts_occurred_ms / 1000)::BIGINT, floor(epoch(timestamp))::BIGINT) AS end_s,
    coalesce(floor(ts_occurred_ms / 1000)::BIGINT, floor(epoch(timestamp))::BIGINT) - watch_time AS start_s
  FROM w WHERE NOT coalesce(timestamp < prev_max - INTERVAL 2 HOUR, false)
    AND dw_d_id IS NOT NULL AND content_id IS NOT NULL AND watch_time IS NOT NULL AND watch_time > 0
    AND content_id IN (SELECT content_id FROM live)
), m AS (
  SELECT content_id, dw_d_id,
    unnest(generate_series(floor(start_s / 60)::BIGINT, greatest(floor(start_s / 60)::BIGINT, (ceil(end_s / 60) - 1)::BIGINT))) AS mm
  FROM v WHERE end_s > start_s
)
SELECT content_id, to_timestamp(mm * 60) AS minute, count(DISTINCT dw_d_id) AS devices FROM m GROUP BY ALL
