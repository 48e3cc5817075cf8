-- Cohort key and decoded parts per distinct segment text.
WITH dev AS (
  SELECT list(m.value) AS vals FROM targeting_config, unnest(value_map) AS u(m) WHERE tag_type = 'DevicePriceTag'
), s AS (
  SELECT DISTINCT user_segments FROM watch_events
), t AS (
  SELECT user_segments, vals,
    CASE WHEN json_valid(user_segments) AND json_type(user_segments::JSON) = 'ARRAY'
           THEN from_json(user_segments, '["VARCHAR"]')
         WHEN json_valid(user_segments) AND json_type(user_segments::JSON) = 'OBJECT'
           THEN coalesce(from_json(json_extract(user_segments, '$.data'), '["VARCHAR"]'), []::VARCHAR[]) END AS tags
  FROM s, dev
), k AS (
  SELECT user_segments, vals, list_sort(list_distinct(list_filter(
      list_transform(tags, lambda x: CASE x WHEN 'DF01' THEN 'FB_MALE_13-17' WHEN 'DF02' THEN 'FB_MALE_18-24'
                                       WHEN 'DF03' THEN 'FB_MALE_25-34' WHEN 'DF04' THEN 'FB_MALE_35-44' ELSE x END),
      lambda x: list_contains(vals, x) OR starts_with(x, 'NCCS_') OR starts_with(x, 'CITY_')
           OR starts_with(x, 'STATE_') OR starts_with(x, 'FMD00') OR starts_with(x, 'MMD00') OR starts_with(x, 'P_')
           OR starts_with(x, 'R_F') OR starts_with(x, 'R_M') OR contains(x, '_MALE_') OR contains(x, '_FEMALE_')))) AS kept
  FROM t
), d AS (
  SELECT user_segments, array_to_string(kept, '|') AS cohort,
    list_filter(kept, lambda x: contains(x, '_MALE_') OR contains(x, '_FEMALE_'))[1] AS demo,
    list_filter(kept, lambda x: starts_with(x, 'NCCS_'))[1] AS nccs_tag,
    list_filter(kept, lambda x: list_contains(vals, x))[1] AS device_tag
  FROM k
)
SELECT user_segments, cohort,
  CASE WHEN cohort IS NULL THEN NULL WHEN demo IS NULL THEN '' WHEN contains(demo, '_FEMALE_') THEN 'female' ELSE 'male' END AS gender,
  CASE WHEN cohort IS NULL THEN NULL ELSE coalesce(regexp_extract(demo, '[^_]*$'), '') END AS age,
  CASE WHEN cohort IS NULL THEN NULL ELSE coalesce(substr(nccs_tag, 6), '') END AS nccs,
  CASE WHEN cohort IS NULL THEN NULL ELSE coalesce(device_tag, '') END AS device
FROM d
