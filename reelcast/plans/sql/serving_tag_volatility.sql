-- Distinct cohort keys per device, and row and latest-key shares per key.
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
v AS (SELECT * FROM c WHERE valid AND cohort IS NOT NULL AND cohort <> ''),
d AS (SELECT dw_d_id, count(DISTINCT cohort) AS n, arg_max(cohort, (end_s, cohort)) AS latest FROM v GROUP BY dw_d_id),
r AS (SELECT cohort, count(*) AS rc FROM v GROUP BY cohort),
l AS (SELECT latest AS cohort, count(*) AS lc FROM d GROUP BY latest)
SELECT n, NULL AS cohort, count(*) AS devices, NULL::DOUBLE AS row_share, NULL::DOUBLE AS latest_share FROM d GROUP BY n
UNION ALL
SELECT NULL, coalesce(r.cohort, l.cohort), NULL, coalesce(rc, 0) / (SELECT count(*) FROM v), coalesce(lc, 0) / (SELECT count(*) FROM d)
FROM r FULL JOIN l ON r.cohort = l.cohort
