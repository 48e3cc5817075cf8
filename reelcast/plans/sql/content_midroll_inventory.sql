-- Mid-roll inventory and reach per live content and tournament (25% sample, views end at receipt, cleaned breaks).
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
), nb AS (
SELECT content_id, lower(trim(playout_id)) AS playout_id, lower(trim(language)) AS language,
  lower(trim(tenant)) AS country, lower(trim(p.platform)) AS platform, break_id, break_start, break_end, duration,
  coalesce(duration > 0 AND duration < 3600, false)
    AND NOT coalesce(lower(stream_type) LIKE '%overlay%', false)
    AND NOT coalesce(lower(creative_path) LIKE '%overlay%', false) AS for_labels
FROM typed, unnest(string_split(typed.platform, '|')) AS p(platform)
WHERE break_start IS NOT NULL AND break_end IS NOT NULL

),
views AS (
  SELECT dw_d_id, dw_p_id, content_id, cd,
    coalesce(floor(ts_occurred_ms / 1000)::BIGINT, floor(epoch(timestamp))::BIGINT) AS end_s,
    least(coalesce(floor(ts_occurred_ms / 1000)::BIGINT, floor(epoch(timestamp))::BIGINT), floor(epoch(received_at))::BIGINT) AS label_end_s,
    coalesce(floor(ts_occurred_ms / 1000)::BIGINT, floor(epoch(timestamp))::BIGINT) - watch_time AS start_s,
    coalesce(CASE WHEN lower(trim(language)) IN ('', 'na', 'unknown language') THEN NULL ELSE lower(trim(language)) END,
             CASE WHEN lower(trim(audio_language)) IN ('', 'na', 'unknown language') THEN NULL ELSE lower(trim(audio_language)) END,
             'unknown') AS language,
    lower(trim(platform)) AS platform, lower(trim(country)) AS country
  FROM watch_events WHERE dw_d_id IS NOT NULL AND content_id IS NOT NULL AND watch_time IS NOT NULL AND watch_time > 0
),
cb AS (
  SELECT * FROM (
    SELECT *, lag(break_end) OVER (PARTITION BY content_id, playout_id, language, country, platform
                                   ORDER BY break_start NULLS FIRST, break_end NULLS FIRST, break_id NULLS FIRST) AS prev_end
    FROM nb WHERE for_labels)
  WHERE prev_end IS NULL OR break_start >= prev_end
),
live AS (
  SELECT DISTINCT contentid AS content_id, tournamentid AS tournament_id, to_timestamp(startdate) AS start_time
  FROM match_catalogue
  WHERE lower(gamename) = 'cricket' AND NOT hidden AND NOT deleted AND NOT replay AND NOT highlight
    AND title IS NOT NULL AND lower(title) LIKE '% vs %'
    AND NOT (lower(title) LIKE '%mock%' OR lower(title) LIKE '%test%' OR lower(title) LIKE '%warm-up%' OR lower(title) LIKE '%warm up%')
),
pairs AS (
  SELECT v.dw_d_id, v.content_id, least(v.label_end_s, b.break_end) - greatest(v.start_s, b.break_start) AS ad_time
  FROM views v JOIN cb b ON v.content_id = b.content_id AND v.language = b.language AND v.country = b.country
  AND (v.platform = b.platform OR b.platform = 'na')
WHERE least(v.label_end_s, b.break_end) - greatest(v.start_s, b.break_start) > 0
    AND right(lower(v.dw_p_id), 1) IN ('2', 'a', 'e', '8')
)
SELECT 'content' AS level, content_id AS id, trunc(round(sum(ad_time) / 10 * 4, 6))::BIGINT AS inventory,
  4 * count(DISTINCT dw_d_id) AS reach FROM pairs GROUP BY content_id
UNION ALL
SELECT 'tournament', tournament_id, trunc(round(sum(ad_time) / 10 * 4, 6))::BIGINT, 4 * count(DISTINCT dw_d_id)
FROM pairs JOIN (SELECT DISTINCT content_id, tournament_id FROM live) USING (content_id) GROUP BY tournament_id
