-- Impressions, goals and impression-seconds per combination of targeting rules and year of first delivery.
WITH k AS (
  SELECT ad_set_id, array_to_string(list_sort(list(DISTINCT
    lower(coalesce(r.attribute, '')) || CASE r.rule_type WHEN 'EXCLUDE' THEN '!' ELSE '=' END || lower(trim(coalesce(r.value, ''))))), '|') AS combination
  FROM ad_sets, unnest(rules) AS u(r) WHERE r.rule_type IN ('INCLUDE', 'EXCLUDE') GROUP BY ad_set_id
), d AS (SELECT ad_set_id, sum(impressions) AS impressions, substr(min(cd), 1, 4) AS year FROM ad_set_delivery GROUP BY ad_set_id)
SELECT coalesce(combination, '') AS combination, year, count(*) AS ad_sets, sum(impressions)::BIGINT AS impressions,
  sum(impression_target)::BIGINT AS impression_target, sum(impressions * creative_ms / 1000) AS impression_seconds
FROM d JOIN (SELECT DISTINCT ad_set_id, impression_target, creative_ms FROM ad_sets WHERE name NOT ILIKE '%test%') USING (ad_set_id)
LEFT JOIN k USING (ad_set_id) GROUP BY ALL
