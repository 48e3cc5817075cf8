-- Opportunities per day and placement without a matching ad set in flight, and with several.
WITH e AS (
  SELECT row_number() OVER () AS id, * FROM ad_events
  WHERE request_id IS NOT NULL AND break_id IS NOT NULL
    AND NOT (coalesce(upper(ad_placement), '') = 'PREROLL' AND coalesce(lower(content_type) = 'sport_live', false))),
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
  SELECT cd, CASE WHEN ad_placement IS NULL THEN 'NULL'
                  WHEN upper(ad_placement) IN ('BILLBOARD_HOME', 'SKINNY_HOME', 'PREROLL', 'MIDROLL') THEN upper(ad_placement)
                  ELSE 'OTHERS' END AS placement, request_id, break_id, id FROM e
), c AS (
  SELECT o.cd, placement, o.request_id, o.break_id, count(DISTINCT ad_set_id) AS n
  FROM o LEFT JOIN x ON x.id = o.id AND o.cd::DATE BETWEEN a AND b GROUP BY ALL)
SELECT cd, placement, count(*) AS opportunities, count(*) FILTER (WHERE n = 0) AS unclaimed,
  count(*) FILTER (WHERE n > 1) AS contested, avg(n) AS mean_ad_sets FROM c GROUP BY ALL
