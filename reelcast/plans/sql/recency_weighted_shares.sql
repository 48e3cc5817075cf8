-- Pre-roll cohort share as a recency-weighted sum over the days each cohort was seen (alpha 0.2).
WITH dev AS (
  SELECT list(m.value) AS vals FROM targeting_config, unnest(value_map) AS u(m) WHERE tag_type = 'DevicePriceTag'
), e AS (
  SELECT cd AS day, array_to_string(list_sort(list_distinct(list_filter(
      list_transform(list_transform(string_split(user_segment, ','), lambda y: trim(y)),
                     lambda x: CASE x WHEN 'DF01' THEN 'FB_MALE_13-17' WHEN 'DF02' THEN 'FB_MALE_18-24'
                                      WHEN 'DF03' THEN 'FB_MALE_25-34' WHEN 'DF04' THEN 'FB_MALE_35-44' ELSE x END),
      lambda x: list_contains(vals, x) OR starts_with(x, 'NCCS_') OR starts_with(x, 'CITY_')
           OR starts_with(x, 'STATE_') OR starts_with(x, 'FMD00') OR starts_with(x, 'MMD00') OR starts_with(x, 'P_')
           OR starts_with(x, 'R_F') OR starts_with(x, 'R_M') OR contains(x, '_MALE_') OR contains(x, '_FEMALE_')))), '|') AS cohort
  FROM ad_events, dev WHERE lower(ad_placement) = 'preroll' AND lower(content_type) = 'sport_live'
), per AS (SELECT day, cohort, count(*) AS m FROM e GROUP BY ALL),
sh AS (SELECT p.day, p.cohort, p.m / sum(p.m) OVER (PARTITION BY p.day) AS share FROM per p),
r AS (SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY day DESC) AS rk FROM sh)
SELECT cohort, sum(share * 0.2 * pow(0.8, rk - 1)) AS share FROM r GROUP BY cohort
