-- Audience tags gained and lost between a device's viewing days.
WITH dev AS (
  SELECT list(m.value) AS vals FROM targeting_config, unnest(value_map) AS u(m) WHERE tag_type = 'DevicePriceTag'
), t AS (
  SELECT w.*, vals,
    CASE WHEN json_valid(user_segments) AND json_type(user_segments::JSON) = 'ARRAY'
           THEN from_json(user_segments, '["VARCHAR"]')
         WHEN json_valid(user_segments) AND json_type(user_segments::JSON) = 'OBJECT'
           THEN coalesce(from_json(json_extract(user_segments, '$.data'), '["VARCHAR"]'), []::VARCHAR[]) END AS tags
  FROM watch_events w, dev
), k AS (
  SELECT *, list_sort(list_distinct(list_filter(
      list_transform(tags, lambda x: CASE x WHEN 'DF01' THEN 'FB_MALE_13-17' WHEN 'DF02' THEN 'FB_MALE_18-24'
                                       WHEN 'DF03' THEN 'FB_MALE_25-34' WHEN 'DF04' THEN 'FB_MALE_35-44' ELSE x END),
      lambda x: list_contains(vals, x) OR starts_with(x, 'NCCS_') OR starts_with(x, 'CITY_')
           OR starts_with(x, 'STATE_') OR starts_with(x, 'FMD00') OR starts_with(x, 'MMD00') OR starts_with(x, 'P_')
           OR starts_with(x, 'R_F') OR starts_with(x, 'R_M') OR contains(x, '_MALE_') OR contains(x, '_FEMALE_')))) AS kept
  FROM t
), c AS (
  SELECT *, array_to_string(kept, '|') AS cohort,
    list_filter(kept, lambda x: contains(x, '_MALE_') OR contains(x, '_FEMALE_'))[1] AS demo,
    list_filter(kept, lambda x: starts_with(x, 'NCCS_'))[1] AS nccs_tag,
    list_filter(kept, lambda x: list_contains(vals, x))[1] AS device_tag,
    coalesce(floor(ts_occurred_ms / 1000)::BIGINT, floor(epoch(timestamp))::BIGINT) AS end_s,
    dw_d_id IS NOT NULL AND content_id IS NOT NULL AND watch_time IS NOT NULL AND watch_time > 0 AS valid
  FROM k
),
d AS (
  SELECT dw_d_id, cd, list_filter(string_split(arg_max(cohort, (end_s, cohort)), '|'), lambda x: x <> '') AS tags
  FROM c WHERE valid AND cohort IS NOT NULL GROUP BY dw_d_id, cd
), p AS (SELECT *, lag(tags) OVER (PARTITION BY dw_d_id ORDER BY cd) AS earlier FROM d),
g AS (
  SELECT dw_d_id, unnest(list_filter(tags, lambda x: NOT list_contains(earlier, x))) AS tag, 1 AS gained FROM p WHERE earlier IS NOT NULL
  UNION ALL
  SELECT dw_d_id, unnest(list_filter(earlier, lambda x: NOT list_contains(tags, x))), 0 FROM p WHERE earlier IS NOT NULL)
SELECT tag, sum(gained) AS added, sum(1 - gained) AS removed, count(DISTINCT dw_d_id) AS devices FROM g GROUP BY tag
