-- Affluence, device-price, third-party and custom codes per ad event.
WITH pm AS (
  SELECT m.value AS v, m.bucket AS b FROM targeting_config, unnest(value_map) AS u(m) WHERE tag_type = 'DevicePriceTag'
), e AS (
  SELECT request_id, break_id,
    coalesce(list_transform(string_split(user_segment, ','), lambda x: trim(x)), []) AS tags,
    coalesce(list_transform(string_split(custom_tags, ','), lambda x: trim(x)), []) AS customs,
    (SELECT map(list(v), list(b)) FROM pm) AS pmap
  FROM ad_events
), j AS (
  SELECT request_id, break_id,
    array_to_string(list_sort(list_distinct(list_filter(tags, lambda x: starts_with(x, 'NCCS_')))), ',') AS nccs,
    array_to_string(list_sort(list_distinct(list_filter(list_transform(tags, lambda x: element_at(pmap, x)[1]), lambda x: x IS NOT NULL))), ',') AS device_price,
    array_to_string(list_sort(list_distinct(list_filter(tags, lambda x: regexp_full_match(x, '[PE][0-9A-Z]{2}')))), ',') AS third_party,
    array_to_string(list_sort(list_distinct(list_filter(customs, lambda x: NOT ends_with(x, '_NA')))), ',') AS custom
  FROM e
)
SELECT request_id, break_id,
  CASE WHEN nccs = '' THEN 'other' ELSE nccs END AS nccs,
  CASE WHEN device_price = '' THEN 'other' ELSE device_price END AS device_price,
  CASE WHEN third_party = '' THEN 'other' ELSE third_party END AS third_party,
  CASE WHEN custom = '' THEN 'other' ELSE custom END AS custom
FROM j
