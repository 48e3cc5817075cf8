-- Each genre's share of a day's watch time.
WITH g AS (
  SELECT cd, coalesce(CASE WHEN lower(trim(cms_genre)) <> '' THEN lower(trim(cms_genre)) END, 'unknown') AS genre,
    sum(CASE WHEN watch_time >= 86400 THEN 0.0 ELSE watch_time END) AS watch_time
  FROM daily_watch GROUP BY ALL)
SELECT cd, genre, watch_time,
  CASE WHEN sum(watch_time) OVER (PARTITION BY cd) <> 0 THEN watch_time / sum(watch_time) OVER (PARTITION BY cd) END AS share
FROM g
