-- Viewers and watch time per viewer per content, day and tier.
SELECT content_id, cd, tier, count(DISTINCT dw_p_id) AS viewers, sum(wt) AS watch_time,
  CASE WHEN count(DISTINCT dw_p_id) > 0 THEN sum(wt) / count(DISTINCT dw_p_id) END AS watch_time_per_viewer
FROM (SELECT *, CASE WHEN lower(trim(subscription_status)) IN ('active', 'cancelled', 'graceperiod') THEN 'paid' ELSE 'free' END AS tier,
             CASE WHEN watch_time >= 86400 THEN 0.0 ELSE watch_time END AS wt FROM daily_watch)
GROUP BY content_id, cd, tier
