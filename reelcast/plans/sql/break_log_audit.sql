-- Daily quality report on the raw break log.
WITH t AS (
  SELECT
    coalesce(try_strptime(trim(start_date), '%Y-%m-%d'), try_strptime(trim(start_date), '%d/%m/%Y'))::DATE AS day,
    epoch(coalesce(try_strptime('1970-01-01 ' || upper(trim(start_time)), '%Y-%m-%d %H:%M:%S'),
                   try_strptime('1970-01-01 ' || upper(trim(start_time)), '%Y-%m-%d %I:%M:%S %p')))::BIGINT AS ss,
    epoch(coalesce(try_strptime('1970-01-01 ' || upper(trim(end_time)), '%Y-%m-%d %H:%M:%S'),
                   try_strptime('1970-01-01 ' || upper(trim(end_time)), '%Y-%m-%d %I:%M:%S %p')))::BIGINT AS es,
    coalesce(lower(trim(platform)) = 'na', false) AS wild,
    CASE WHEN regexp_full_match(trim(actual_time), '[0-9]+') THEN trim(actual_time)::BIGINT
         WHEN regexp_full_match(trim(actual_time), '[0-9]+:[0-9]{1,2}:[0-9]{1,2}') THEN
           split_part(trim(actual_time), ':', 1)::BIGINT * 3600 + split_part(trim(actual_time), ':', 2)::BIGINT * 60
           + split_part(trim(actual_time), ':', 3)::BIGINT END AS dur
  FROM break_log
)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE ss IS NULL OR es IS NULL) AS bad_time,
  count(*) FILTER (WHERE ss IS NOT NULL AND es IS NOT NULL AND ss < 10800) AS early,
  count(*) FILTER (WHERE wild) / count(*) AS wildcard_share, min(dur) AS min_duration, max(dur) AS max_duration
FROM t GROUP BY day
