-- Smoothed (language, cohort) shares with requested languages lacking history seeded from the smallest language.
WITH dev AS (
  SELECT list(m.value) AS vals FROM targeting_config, unnest(value_map) AS u(m) WHERE tag_type = 'DevicePriceTag'
), t AS (
  SELECT *,
    coalesce(try_strptime(trim(start_date), '%Y-%m-%d'), try_strptime(trim(start_date), '%d/%m/%Y'))::DATE AS sd,
    coalesce(try_strptime(trim(end_date), '%Y-%m-%d'), try_strptime(trim(end_date), '%d/%m/%Y'))::DATE AS ed,
    epoch(coalesce(try_strptime('1970-01-01 ' || upper(trim(start_time)), '%Y-%m-%d %H:%M:%S'),
                   try_strptime('1970-01-01 ' || upper(trim(start_time)), '%Y-%m-%d %I:%M:%S %p')))::BIGINT AS ss,
    epoch(coalesce(try_strptime('1970-01-01 ' || upper(trim(end_time)), '%Y-%m-%d %H:%M:%S'),
                   try_strptime('1970-01-01 ' || upper(trim(end_time)), '%Y-%m-%d %I:%M:%S %p')))::BIGINT AS es
  FROM break_log
), breaks AS (
  SELECT content_id, lower(trim(playout_id)) AS playout_id, lower(trim(language)) AS language,
    lower(trim(tenant)) AS country, lower(trim(p.platform)) AS platform,
    (sd - DATE '1970-01-01')::BIGINT * 86400 + ss + CASE WHEN ss < 10800 THEN 86400 ELSE 0 END - 19800 AS break_start,
    (ed - DATE '1970-01-01')::BIGINT * 86400 + es + CASE WHEN es < 10800 THEN 86400 ELSE 0 END - 19800 AS break_end
  FROM t, unnest(string_split(t.platform, '|')) AS p(platform)
  WHERE sd IS NOT NULL AND ss IS NOT NULL AND ed IS NOT NULL AND es IS NOT NULL
), seg AS (
  SELECT w.*, dev.vals,
    CASE WHEN json_valid(user_segments) AND json_type(user_segments::JSON) = 'ARRAY'
           THEN from_json(user_segments, '["VARCHAR"]')
         WHEN json_valid(user_segments) AND json_type(user_segments::JSON) = 'OBJECT'
           THEN coalesce(from_json(json_extract(user_segments, '$.data'), '["VARCHAR"]'), []::VARCHAR[]) END AS tags
  FROM watch_events w, dev
  WHERE right(lower(dw_p_id), 1) IN ('2', 'a', 'e', '8')
    AND dw_d_id IS NOT NULL AND watch_time IS NOT NULL AND watch_time > 0 AND content_id IS NOT NULL
), views AS (
  SELECT cd, dw_d_id, content_id,
    coalesce(floor(ts_occurred_ms / 1000)::BIGINT, floor(epoch(timestamp))::BIGINT) AS end_s,
    coalesce(floor(ts_occurred_ms / 1000)::BIGINT, floor(epoch(timestamp))::BIGINT) - watch_time AS start_s,
    coalesce(CASE WHEN lower(trim(language)) IN ('', 'na', 'unknown language') THEN NULL ELSE lower(trim(language)) END,
             CASE WHEN lower(trim(audio_language)) IN ('', 'na', 'unknown language') THEN NULL ELSE lower(trim(audio_language)) END,
             'unknown') AS language,
    lower(trim(platform)) AS platform, lower(trim(country)) AS country,
    lower(trim(city)) AS city, lower(trim(state)) AS state,
    array_to_string(list_sort(list_distinct(list_filter(
      list_transform(tags, lambda x: CASE x WHEN 'DF01' THEN 'FB_MALE_13-17' WHEN 'DF02' THEN 'FB_MALE_18-24'
                                       WHEN 'DF03' THEN 'FB_MALE_25-34' WHEN 'DF04' THEN 'FB_MALE_35-44' ELSE x END),
      lambda x: list_contains(vals, x) OR starts_with(x, 'NCCS_') OR starts_with(x, 'CITY_')
           OR starts_with(x, 'STATE_') OR starts_with(x, 'FMD00') OR starts_with(x, 'MMD00') OR starts_with(x, 'P_')
           OR starts_with(x, 'R_F') OR starts_with(x, 'R_M') OR contains(x, '_MALE_') OR contains(x, '_FEMALE_')))), '|') AS cohort
  FROM seg
), fb AS (
  SELECT cd, dw_d_id, arg_min(k, (-length(k), k)) AS fallback_cohort FROM (
    SELECT ad_events.cd, dw_d_id, array_to_string(list_sort(list_distinct(list_filter(
      list_transform(list_transform(string_split(user_segment, ','), lambda y: trim(y)),
                     lambda x: CASE x WHEN 'DF01' THEN 'FB_MALE_13-17' WHEN 'DF02' THEN 'FB_MALE_18-24'
                                 WHEN 'DF03' THEN 'FB_MALE_25-34' WHEN 'DF04' THEN 'FB_MALE_35-44' ELSE x END),
      lambda x: list_contains(vals, x) OR starts_with(x, 'NCCS_') OR starts_with(x, 'CITY_')
           OR starts_with(x, 'STATE_') OR starts_with(x, 'FMD00') OR starts_with(x, 'MMD00') OR starts_with(x, 'P_')
           OR starts_with(x, 'R_F') OR starts_with(x, 'R_M') OR contains(x, '_MALE_') OR contains(x, '_FEMALE_')))), '|') AS k
    FROM ad_events, dev WHERE dw_d_id IS NOT NULL AND user_segment IS NOT NULL
  ) GROUP BY cd, dw_d_id
), v2 AS (
  SELECT v.* REPLACE (CASE WHEN cohort IS NULL OR cohort = '' THEN coalesce(fb.fallback_cohort, cohort) ELSE cohort END AS cohort)
  FROM views v LEFT JOIN fb USING (cd, dw_d_id)
),
facts AS (
SELECT v2.cd, v2.content_id, b.playout_id, v2.language, v2.platform, v2.country, v2.city, v2.state, v2.cohort,
  sum(least(v2.end_s, b.break_end) - greatest(v2.start_s, b.break_start)) AS ad_time,
  count(DISTINCT v2.dw_d_id) AS reach
FROM v2 JOIN breaks b
  ON v2.content_id = b.content_id AND v2.language = b.language AND v2.country = b.country
 AND (v2.platform = b.platform OR b.platform = 'na')
WHERE least(v2.end_s, b.break_end) - greatest(v2.start_s, b.break_start) > 0
GROUP BY ALL
),
d AS (SELECT max(timezone('UTC', fetched_at)::DATE) AS run_date FROM forecast_requests),
s AS (
  SELECT request_id, fetched_at, body::JSON AS j FROM forecast_requests, d
  WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND timezone('UTC', fetched_at)::DATE <= d.run_date
), m AS (
  SELECT request_id, fetched_at, (j->>'tournamentId')::BIGINT AS tournament_id, j->>'tournamentType' AS tournament_type,
    unnest(from_json(coalesce(j->'matchDetails', j->'matchDetailsResponses'), '["JSON"]')) AS mj
  FROM s
), f AS (
  SELECT *, coalesce(mj->'teams', mj->'team', mj->'teamResponses') AS tj,
    lower(mj->>'matchType') AS mt, lower(trim(mj->>'publicHoliday')) AS hol, mj->'contentLanguages' AS cl
  FROM m
), r AS (
  SELECT tournament_id, (mj->>'matchId')::BIGINT AS match_id, request_id, fetched_at, tournament_type,
    (mj->>'matchDate')::DATE AS match_date, (mj->>'matchStartHour')::INT AS start_hour,
    CASE WHEN mt LIKE '%group%' THEN 'group' WHEN mt LIKE '%knockout%' THEN 'final' ELSE lower(trim(mj->>'matchType')) END AS stage,
    lower(trim(tj->0->>'name')) AS team1, lower(trim(tj->1->>'name')) AS team2,
    CASE WHEN starts_with(lower(trim(tj->0->>'tier')), 'tier') THEN lower(trim(tj->0->>'tier')) ELSE 'tier' || lower(trim(tj->0->>'tier')) END AS tier1,
    CASE WHEN starts_with(lower(trim(tj->1->>'tier')), 'tier') THEN lower(trim(tj->1->>'tier')) ELSE 'tier' || lower(trim(tj->1->>'tier')) END AS tier2,
    CASE WHEN json_type(cl) = 'ARRAY' THEN from_json(cl, '["VARCHAR"]')
         WHEN cl IS NULL OR trim(cl->>'$') = '' THEN []::VARCHAR[]
         ELSE list_filter(list_transform(string_split(cl->>'$', ','), lambda x: trim(x)), lambda x: x <> '') END AS languages,
    CASE hol WHEN 'true' THEN true WHEN 'false' THEN false END AS holiday,
    (mj->>'fixedBreak')::BIGINT * (mj->>'averageBreakDuration')::BIGINT + (mj->>'adhocBreak')::BIGINT * (mj->>'adhocBreakDuration')::BIGINT AS break_seconds,
    (mj->>'estimatedMatchDuration')::INT AS duration_minutes,
    (mj->>'matchDate')::DATE >= (SELECT run_date FROM d) AS to_forecast
  FROM f
),
req AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY tournament_id, match_id ORDER BY fetched_at DESC, request_id DESC) AS rn FROM r)
WHERE rn = 1
),
per AS (SELECT cd AS day, language, cohort, sum(ad_time) AS m FROM facts GROUP BY ALL),
sh AS (SELECT day, language, cohort, m / sum(m) OVER (PARTITION BY day) AS share FROM per),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS i, count(*) OVER () - 1 AS n FROM (SELECT DISTINCT day FROM per)),
w AS (SELECT day, CASE WHEN i = 1 THEN pow(0.8, n - 1) ELSE 0.2 * pow(0.8, n - i) END AS w FROM days WHERE i <= n),
ew AS (SELECT language, cohort, sum(share * w) AS share FROM sh JOIN w USING (day) GROUP BY ALL),
tot AS (SELECT language, sum(share) AS w FROM ew GROUP BY language),
smallest AS (SELECT arg_min(language, (w, language)) AS src, min(w) AS w FROM tot),
required AS (SELECT DISTINCT lower(trim(l)) AS language FROM req, unnest(languages) AS u(l) WHERE to_forecast AND lower(trim(l)) <> ''),
missing AS (SELECT language FROM required WHERE language NOT IN (SELECT language FROM tot)),
k AS (SELECT count(*) AS k FROM missing),
allrows AS (
  SELECT language, cohort, share FROM ew
  UNION ALL
  SELECT mi.language, e.cohort, e.share FROM missing mi, ew e WHERE e.language = (SELECT src FROM smallest))
SELECT language, cohort, share / (1 + (SELECT k FROM k) * coalesce((SELECT w FROM smallest), 0)) AS share FROM allrows
