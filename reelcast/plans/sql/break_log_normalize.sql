-- Typed UTC break intervals, one row per platform; rows whose times do not parse are dropped.
WITH t AS (
  SELECT *,
    coalesce(try_strptime(trim(start_date), '%Y-%m-%d'), try_strptime(trim(start_date), '%d/%m/%Y'))::DATE AS sd,
    coalesce(try_strptime(trim(end_date), '%Y-%m-%d'), try_strptime(trim(end_date), '%d/%m/%Y'))::DATE AS ed,
    epoch(coalesce(try_strptime('1970-01-01 ' || upper(trim(start_time)), '%Y-%m-%d %H:%M:%S'),
                   try_strptime('1970-01-01 ' || upper(trim(start_time)), '%Y-%m-%d %I:%M:%S %p')))::BIGINT AS ss,
    epoch(coalesce(try_strptime('1970-01-01 ' || upper(trim(end_time)), '%Y-%m-%d %H:%M:%S'),
                   try_strptime('1970-01-01 ' || upper(trim(end_time)), '%Y-%m-%d %I:%M:%S %p')))::BIGINT AS es,
    CASE WHEN regexp_full_match(trim(actual_time), '[0-9]+') THEN trim(actual_time)::BIGINT
         WHEN regexp_full_match(trim(actual_time), '[0-9]+:[0-9]{1,2}:[0-9]{1,2}') THEN
           split_part(trim(actual_time), ':', 1)::BIGINT * 3600 + split_part(trim(actual_time), ':', 2)::BIGINT * 60
           + split_part(trim(actual_time), ':', 3)::BIGINT END AS duration
  FROM break_log
), typed AS (
  SELECT *,
    (sd - DATE '1970-01-01')::BIGINT * 86400 + ss + CASE WHEN ss < 10800 THEN 86400 ELSE 0 END - 19800 AS break_start,
    (ed - DATE '1970-01-01')::BIGINT * 86400 + es + CASE WHEN es < 10800 THEN 86400 ELSE 0 END - 19800 AS break_end
  FROM t
)
SELECT content_id, lower(trim(playout_id)) AS playout_id, lower(trim(language)) AS language,
  lower(trim(tenant)) AS country, lower(trim(p.platform)) AS platform, break_id, break_start, break_end, duration,
  coalesce(duration > 0 AND duration < 3600, false)
    AND NOT coalesce(lower(stream_type) LIKE '%overlay%', false)
    AND NOT coalesce(lower(creative_path) LIKE '%overlay%', false) AS for_labels
FROM typed, unnest(string_split(typed.platform, '|')) AS p(platform)
WHERE break_start IS NOT NULL AND break_end IS NOT NULL
