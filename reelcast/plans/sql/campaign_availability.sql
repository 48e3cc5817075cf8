-- Ad opportunities that each ad set's rules match, and those expected during its flight.
WITH e AS (SELECT row_number() OVER () AS id, * FROM ad_events),
r AS (
  SELECT DISTINCT ad_set_id, r.rule_type, r.attribute, lower(trim(r.value)) AS value
  FROM ad_sets, unnest(rules) AS u(r) WHERE enabled AND deleted IS NOT TRUE AND r.rule_type IN ('INCLUDE', 'EXCLUDE')
), n AS (SELECT ad_set_id, count(DISTINCT coalesce(attribute, '')) AS wanted FROM r WHERE rule_type = 'INCLUDE' GROUP BY ad_set_id),
p AS (
  SELECT id, attribute, trim(unnest(string_split(lower(text), ','))) AS value
  FROM (UNPIVOT (SELECT id, * EXCLUDE (id) REPLACE (break_slot_count::VARCHAR AS break_slot_count) FROM e)
        ON COLUMNS(* EXCLUDE (id)) INTO NAME attribute VALUE text)
), h AS (
  SELECT id, ad_set_id, count(DISTINCT attribute) FILTER (WHERE rule_type = 'INCLUDE') AS met, bool_or(rule_type = 'EXCLUDE') AS barred
  FROM p JOIN r USING (attribute, value) GROUP BY ALL
), s AS (SELECT DISTINCT ad_set_id, impression_target, try_cast(start_date AS DATE) AS a, try_cast(end_date AS DATE) AS b
         FROM ad_sets WHERE enabled AND deleted IS NOT TRUE),
x AS (
  SELECT e.*, s.* FROM e CROSS JOIN s LEFT JOIN n USING (ad_set_id) LEFT JOIN h ON h.id = e.id AND h.ad_set_id = s.ad_set_id
  WHERE coalesce(met, 0) = coalesce(wanted, 0) AND NOT coalesce(barred, false))
, o AS (
  SELECT ad_set_id, count(DISTINCT (request_id, break_id)) FILTER (WHERE request_id IS NOT NULL AND break_id IS NOT NULL) AS opportunities,
    count(DISTINCT dw_d_id) FILTER (WHERE NOT regexp_matches(dw_d_id, '^[0-]*$')) AS reach
  FROM x GROUP BY ad_set_id
), f AS (
  SELECT ad_set_id, impression_target, coalesce(opportunities, 0) AS opportunities, coalesce(reach, 0) AS reach,
    CASE WHEN b >= a THEN coalesce(opportunities, 0) / (SELECT count(DISTINCT cd) FROM ad_events) * (b - a + 1) END AS expected
  FROM s LEFT JOIN o USING (ad_set_id))
SELECT ad_set_id, opportunities, reach, expected, impression_target / nullif(expected, 0) AS goal_share FROM f
