-- Per day, the 25% account sample's rows, devices and watch time scaled back by four.
SELECT cd, count(*) AS rows, count(DISTINCT dw_d_id) AS devices, 4.0 * sum(watch_time) AS watch_time,
  4 * count(DISTINCT dw_d_id) AS est_devices
FROM watch_events WHERE dw_p_id IS NOT NULL AND right(lower(dw_p_id), 1) IN ('2', 'a', 'e', '8') GROUP BY cd
