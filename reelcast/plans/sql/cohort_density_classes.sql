-- Density class per cohort tuple from its targeting bucket's rank by reach over the last 15 fact days.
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
run AS (SELECT strftime(max(cd)::DATE + 1, '%Y-%m-%d') AS d FROM facts),
recent AS (SELECT DISTINCT cd FROM facts, run WHERE cd < run.d ORDER BY cd DESC LIMIT 15),
h AS (SELECT language, platform, city, state, cohort, sum(reach) AS reach FROM facts WHERE cd IN (SELECT cd FROM recent) GROUP BY ALL),
cfg AS (SELECT tag_type, enabled, default_value, acceptable_values AS acc, meta_type,
          list_transform(value_map, lambda m: m.value) AS keys, list_transform(value_map, lambda m: m.bucket) AS bvals
        FROM targeting_config),
ks AS (
  SELECT (SELECT keys FROM cfg WHERE tag_type = 'AgeTag') AS k_age, (SELECT keys FROM cfg WHERE tag_type = 'GenderTag') AS k_gender,
    (SELECT keys FROM cfg WHERE tag_type = 'NCCSTag') AS k_nccs, (SELECT keys FROM cfg WHERE tag_type = 'DevicePriceTag') AS k_device
), tagged AS (
  SELECT h.*,
    list_filter(string_split(h.cohort, '|'), lambda x: list_contains(k_age, x))[1] AS v_age,
    list_filter(string_split(h.cohort, '|'), lambda x: list_contains(k_gender, x))[1] AS v_gender,
    list_filter(string_split(h.cohort, '|'), lambda x: list_contains(k_nccs, x))[1] AS v_nccs,
    list_filter(string_split(h.cohort, '|'), lambda x: list_contains(k_device, x))[1] AS v_device
  FROM h, ks
), mapped AS (
  SELECT t.*, (SELECT CASE WHEN c.enabled IS NULL THEN ''
          WHEN NOT c.enabled THEN c.default_value
          WHEN c.meta_type = 'map' AND list_contains(c.keys, t.language) THEN c.bvals[list_position(c.keys, t.language)]
          WHEN c.meta_type = 'map' AND len(c.acc) > 0 AND list_contains(c.acc, t.language) THEN t.language
          WHEN c.meta_type = 'map' THEN c.default_value
          WHEN (len(c.acc) = 0 AND t.language IS NOT NULL) OR list_contains(c.acc, t.language) THEN t.language
          ELSE c.default_value END FROM cfg c WHERE c.tag_type = 'LanguageTag') AS b_language,
    (SELECT coalesce(c.enabled AND c.meta_type = 'map' AND list_contains(c.keys, t.language) AND c.bvals[list_position(c.keys, t.language)] IS NULL, false)
       FROM cfg c WHERE c.tag_type = 'LanguageTag') AS d_b_language,
    (SELECT CASE WHEN c.enabled IS NULL THEN ''
          WHEN NOT c.enabled THEN c.default_value
          WHEN c.meta_type = 'map' AND list_contains(c.keys, t.platform) THEN c.bvals[list_position(c.keys, t.platform)]
          WHEN c.meta_type = 'map' AND len(c.acc) > 0 AND list_contains(c.acc, t.platform) THEN t.platform
          WHEN c.meta_type = 'map' THEN c.default_value
          WHEN (len(c.acc) = 0 AND t.platform IS NOT NULL) OR list_contains(c.acc, t.platform) THEN t.platform
          ELSE c.default_value END FROM cfg c WHERE c.tag_type = 'PlatformTag') AS b_platform,
    (SELECT coalesce(c.enabled AND c.meta_type = 'map' AND list_contains(c.keys, t.platform) AND c.bvals[list_position(c.keys, t.platform)] IS NULL, false)
       FROM cfg c WHERE c.tag_type = 'PlatformTag') AS d_b_platform,
    (SELECT CASE WHEN c.enabled IS NULL THEN ''
          WHEN NOT c.enabled THEN c.default_value
          WHEN c.meta_type = 'map' AND list_contains(c.keys, t.city) THEN c.bvals[list_position(c.keys, t.city)]
          WHEN c.meta_type = 'map' AND len(c.acc) > 0 AND list_contains(c.acc, t.city) THEN t.city
          WHEN c.meta_type = 'map' THEN c.default_value
          WHEN (len(c.acc) = 0 AND t.city IS NOT NULL) OR list_contains(c.acc, t.city) THEN t.city
          ELSE c.default_value END FROM cfg c WHERE c.tag_type = 'CityTag') AS b_city,
    (SELECT coalesce(c.enabled AND c.meta_type = 'map' AND list_contains(c.keys, t.city) AND c.bvals[list_position(c.keys, t.city)] IS NULL, false)
       FROM cfg c WHERE c.tag_type = 'CityTag') AS d_b_city,
    (SELECT CASE WHEN c.enabled IS NULL THEN ''
          WHEN NOT c.enabled THEN c.default_value
          WHEN c.meta_type = 'map' AND list_contains(c.keys, t.state) THEN c.bvals[list_position(c.keys, t.state)]
          WHEN c.meta_type = 'map' AND len(c.acc) > 0 AND list_contains(c.acc, t.state) THEN t.state
          WHEN c.meta_type = 'map' THEN c.default_value
          WHEN (len(c.acc) = 0 AND t.state IS NOT NULL) OR list_contains(c.acc, t.state) THEN t.state
          ELSE c.default_value END FROM cfg c WHERE c.tag_type = 'StateTag') AS b_state,
    (SELECT coalesce(c.enabled AND c.meta_type = 'map' AND list_contains(c.keys, t.state) AND c.bvals[list_position(c.keys, t.state)] IS NULL, false)
       FROM cfg c WHERE c.tag_type = 'StateTag') AS d_b_state,
    (SELECT CASE WHEN c.enabled IS NULL THEN ''
          WHEN NOT c.enabled THEN c.default_value
          WHEN c.meta_type = 'map' AND list_contains(c.keys, t.v_age) THEN c.bvals[list_position(c.keys, t.v_age)]
          WHEN c.meta_type = 'map' AND len(c.acc) > 0 AND list_contains(c.acc, t.v_age) THEN t.v_age
          WHEN c.meta_type = 'map' THEN c.default_value
          WHEN (len(c.acc) = 0 AND t.v_age IS NOT NULL) OR list_contains(c.acc, t.v_age) THEN t.v_age
          ELSE c.default_value END FROM cfg c WHERE c.tag_type = 'AgeTag') AS b_age,
    (SELECT coalesce(c.enabled AND c.meta_type = 'map' AND list_contains(c.keys, t.v_age) AND c.bvals[list_position(c.keys, t.v_age)] IS NULL, false)
       FROM cfg c WHERE c.tag_type = 'AgeTag') AS d_b_age,
    (SELECT CASE WHEN c.enabled IS NULL THEN ''
          WHEN NOT c.enabled THEN c.default_value
          WHEN c.meta_type = 'map' AND list_contains(c.keys, t.v_gender) THEN c.bvals[list_position(c.keys, t.v_gender)]
          WHEN c.meta_type = 'map' AND len(c.acc) > 0 AND list_contains(c.acc, t.v_gender) THEN t.v_gender
          WHEN c.meta_type = 'map' THEN c.default_value
          WHEN (len(c.acc) = 0 AND t.v_gender IS NOT NULL) OR list_contains(c.acc, t.v_gender) THEN t.v_gender
          ELSE c.default_value END FROM cfg c WHERE c.tag_type = 'GenderTag') AS b_gender,
    (SELECT coalesce(c.enabled AND c.meta_type = 'map' AND list_contains(c.keys, t.v_gender) AND c.bvals[list_position(c.keys, t.v_gender)] IS NULL, false)
       FROM cfg c WHERE c.tag_type = 'GenderTag') AS d_b_gender,
    (SELECT CASE WHEN c.enabled IS NULL THEN ''
          WHEN NOT c.enabled THEN c.default_value
          WHEN c.meta_type = 'map' AND list_contains(c.keys, t.v_nccs) THEN c.bvals[list_position(c.keys, t.v_nccs)]
          WHEN c.meta_type = 'map' AND len(c.acc) > 0 AND list_contains(c.acc, t.v_nccs) THEN t.v_nccs
          WHEN c.meta_type = 'map' THEN c.default_value
          WHEN (len(c.acc) = 0 AND t.v_nccs IS NOT NULL) OR list_contains(c.acc, t.v_nccs) THEN t.v_nccs
          ELSE c.default_value END FROM cfg c WHERE c.tag_type = 'NCCSTag') AS b_nccs,
    (SELECT coalesce(c.enabled AND c.meta_type = 'map' AND list_contains(c.keys, t.v_nccs) AND c.bvals[list_position(c.keys, t.v_nccs)] IS NULL, false)
       FROM cfg c WHERE c.tag_type = 'NCCSTag') AS d_b_nccs,
    (SELECT CASE WHEN c.enabled IS NULL THEN ''
          WHEN NOT c.enabled THEN c.default_value
          WHEN c.meta_type = 'map' AND list_contains(c.keys, t.v_device) THEN c.bvals[list_position(c.keys, t.v_device)]
          WHEN c.meta_type = 'map' AND len(c.acc) > 0 AND list_contains(c.acc, t.v_device) THEN t.v_device
          WHEN c.meta_type = 'map' THEN c.default_value
          WHEN (len(c.acc) = 0 AND t.v_device IS NOT NULL) OR list_contains(c.acc, t.v_device) THEN t.v_device
          ELSE c.default_value END FROM cfg c WHERE c.tag_type = 'DevicePriceTag') AS b_device,
    (SELECT coalesce(c.enabled AND c.meta_type = 'map' AND list_contains(c.keys, t.v_device) AND c.bvals[list_position(c.keys, t.v_device)] IS NULL, false)
       FROM cfg c WHERE c.tag_type = 'DevicePriceTag') AS d_b_device
  FROM tagged t
), kept AS (
  SELECT * FROM mapped WHERE NOT (coalesce(d_b_language, false) OR coalesce(d_b_platform, false) OR coalesce(d_b_city, false)
    OR coalesce(d_b_state, false) OR coalesce(d_b_age, false) OR coalesce(d_b_gender, false) OR coalesce(d_b_nccs, false) OR coalesce(d_b_device, false))
), buckets AS (
  SELECT b_language, b_platform, b_city, b_state, b_age, b_gender, b_nccs, b_device, sum(reach) AS breach FROM kept GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY breach DESC, b_language NULLS FIRST, b_platform NULLS FIRST, b_city NULLS FIRST, b_state NULLS FIRST,
                               b_age NULLS FIRST, b_gender NULLS FIRST, b_nccs NULLS FIRST, b_device NULLS FIRST) / count(*) OVER () AS r
  FROM buckets
)
SELECT k.language, k.platform, k.city, k.state, k.cohort, k.reach,
  CASE WHEN r <= 0.02 THEN 'super_dense' WHEN r <= 0.52 THEN 'dense' ELSE 'sparse' END AS density
FROM kept k JOIN ranked b ON k.b_language IS NOT DISTINCT FROM b.b_language AND k.b_platform IS NOT DISTINCT FROM b.b_platform
  AND k.b_city IS NOT DISTINCT FROM b.b_city AND k.b_state IS NOT DISTINCT FROM b.b_state AND k.b_age IS NOT DISTINCT FROM b.b_age
  AND k.b_gender IS NOT DISTINCT FROM b.b_gender AND k.b_nccs IS NOT DISTINCT FROM b.b_nccs AND k.b_device IS NOT DISTINCT FROM b.b_device
