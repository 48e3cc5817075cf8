-- Date, teams, language, platform and country from each log file name; creative kind from its path.
WITH p AS (SELECT DISTINCT source_file, creative_path FROM break_log),
f AS (SELECT *, string_split(regexp_replace(source_file, '\.csv$', ''), '_') AS f FROM p)
SELECT source_file, creative_path, try_strptime(f[1], '%Y%m%d')::DATE AS log_date,
  CASE WHEN f[3] = 'vs' THEN replace(f[2], '-', ' ') END AS team_a,
  CASE WHEN f[3] = 'vs' THEN replace(f[4], '-', ' ') END AS team_b,
  f[5] AS language, f[6] AS platform, f[7] AS country,
  CASE WHEN coalesce(lower(creative_path) LIKE '%overlay%', false) THEN 'overlay' ELSE 'spot' END AS creative_kind
FROM f
