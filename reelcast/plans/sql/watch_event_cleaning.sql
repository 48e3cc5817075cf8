-- One row per heartbeat with its interval, daily watch time and validity.
SELECT dw_d_id, dw_p_id, content_id, cd,
  coalesce(floor(ts_occurred_ms / 1000)::BIGINT, floor(epoch(timestamp))::BIGINT) AS end_s,
  least(coalesce(floor(ts_occurred_ms / 1000)::BIGINT, floor(epoch(timestamp))::BIGINT), floor(epoch(received_at))::BIGINT) AS label_end_s,
  coalesce(floor(ts_occurred_ms / 1000)::BIGINT, floor(epoch(timestamp))::BIGINT) - watch_time AS start_s,
  CASE WHEN watch_time >= 86400 THEN 0.0 ELSE watch_time END AS daily_watch_time,
  coalesce(dw_d_id IS NOT NULL AND content_id IS NOT NULL AND watch_time IS NOT NULL AND watch_time > 0, false) AS valid
FROM watch_events
