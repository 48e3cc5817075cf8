-- Counts, nulls, moments, exact quantiles, cardinality and top values of viewing-table columns.
WITH num AS (
  SELECT 'watch_events' AS table_name, 'watch_time' AS column_name, watch_time AS v FROM watch_events
  UNION ALL SELECT 'daily_watch', 'watch_time', watch_time FROM daily_watch
), cnt AS (SELECT table_name, column_name, v, count(*) AS c FROM num WHERE v IS NOT NULL GROUP BY ALL),
cum AS (SELECT *, sum(c) OVER (PARTITION BY table_name, column_name ORDER BY v) AS cum,
          sum(c) OVER (PARTITION BY table_name, column_name) AS n FROM cnt),
q AS (SELECT table_name, column_name, min(v) FILTER (WHERE cum >= 0.5 * n) AS p50, min(v) FILTER (WHERE cum >= 0.9 * n) AS p90
      FROM cum GROUP BY ALL),
nstats AS (SELECT table_name, column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls, count(DISTINCT v) AS "distinct",
             avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max FROM num GROUP BY ALL),
txt AS (
  SELECT 'watch_events' AS table_name, 'platform' AS column_name, platform AS v FROM watch_events
  UNION ALL SELECT 'watch_events', 'language', language FROM watch_events
), tcnt AS (SELECT table_name, column_name, v, count(*) AS c FROM txt WHERE v IS NOT NULL GROUP BY ALL),
top AS (SELECT table_name, column_name, arg_min(v, (-c, v)) AS top_value, arg_min(c, (-c, v)) AS top_c, sum(c) AS nn FROM tcnt GROUP BY ALL),
tstats AS (SELECT table_name, column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls, count(DISTINCT v) AS "distinct" FROM txt GROUP BY ALL)
SELECT s.table_name, s.column_name, rows, nulls, "distinct", mean, stddev, min, max, p50, p90, NULL AS top_value, NULL::DOUBLE AS top_share
FROM nstats s LEFT JOIN q USING (table_name, column_name)
UNION ALL
SELECT t.table_name, t.column_name, rows, nulls, "distinct", NULL, NULL, NULL, NULL, NULL, NULL, top_value, top_c / nn
FROM tstats t LEFT JOIN top USING (table_name, column_name)
