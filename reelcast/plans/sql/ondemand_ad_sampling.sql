-- Nested 1/4, 1/100 and 1/300 samples of the busiest ad-event day, enriched and compacted.
WITH d AS (SELECT cd FROM ad_events GROUP BY cd ORDER BY count(*) DESC, cd DESC LIMIT 1),
pm AS (SELECT map(list(m.value), list(m.bucket)) AS pmap FROM targeting_config, unnest(value_map) AS u(m) WHERE tag_type = 'DevicePriceTag'),
cat AS (
  SELECT DISTINCT * FROM (
    SELECT DISTINCT contentid, showcontentid, primarygenre, title, channelname FROM ondemand_catalogue
    UNION ALL
    SELECT contentid, NULL, 'cricket', title, NULL FROM match_catalogue)
), e AS (
  SELECT a.*, ('0x' || substr(md5(adv_id), 1, 15))::BIGINT AS h FROM ad_events a, d
  WHERE a.cd = d.cd AND adv_id IS NOT NULL AND NOT regexp_full_match(adv_id, '[0-]*')
), sr AS (
  SELECT e.*, r AS sample_rate FROM e, unnest([4, 100, 300]) AS t(r) WHERE h % r = 1
), x AS (
  SELECT sr.*, coalesce(lower(cat.primarygenre), '') AS genre,
    coalesce(list_transform(string_split(user_segment, ','), lambda v: trim(v)), []) AS tags,
    coalesce(list_transform(string_split(custom_tags, ','), lambda v: trim(v)), []) AS customs, pmap
  FROM sr LEFT JOIN cat ON sr.content_id = cat.contentid, pm
), y AS (
  SELECT sample_rate::INT AS sample_rate, h % 2147483645 AS user,
    CASE WHEN ad_placement IS NULL THEN 'NULL'
         WHEN upper(ad_placement) IN ('BILLBOARD_HOME', 'SKINNY_HOME', 'PREROLL', 'MIDROLL') THEN upper(ad_placement) ELSE 'OTHERS' END AS placement,
    content_id, genre, lower(content_language) AS language, lower(city) AS city, lower(state) AS state,
    lower(device_platform) AS platform,
    CASE WHEN lower(device_carrier) LIKE '%bsnl%' THEN 'bsnl' WHEN lower(device_carrier) LIKE '%vodafone%' THEN 'vodafone'
         WHEN lower(device_carrier) LIKE '%vi%' THEN 'vi' WHEN lower(device_carrier) LIKE '%idea%' THEN 'idea'
         WHEN lower(device_carrier) LIKE '%airtel%' THEN 'airtel' WHEN lower(device_carrier) LIKE '%jio%' THEN 'jio'
         ELSE 'other' END AS carrier,
    split_part(device_model, '%20', 1) AS model,
    coalesce(nullif(array_to_string(list_sort(list_distinct(list_filter(tags, lambda v: starts_with(v, 'NCCS_')))), ','), ''), 'other') AS nccs,
    coalesce(nullif(array_to_string(list_sort(list_distinct(list_filter(list_transform(tags, lambda v: element_at(pmap, v)[1]), lambda v: v IS NOT NULL))), ','), ''), 'other') AS device_price,
    coalesce(nullif(array_to_string(list_sort(list_distinct(list_filter(tags, lambda v: regexp_full_match(v, '[PE][0-9A-Z]{2}')))), ','), ''), 'other') AS third_party,
    coalesce(nullif(array_to_string(list_sort(list_distinct(list_filter(customs, lambda v: NOT ends_with(v, '_NA')))), ','), ''), 'other') AS custom,
    break_slot_count
  FROM x
)
SELECT sample_rate, user, placement, content_id, genre, language, city, state, platform, carrier, model, nccs, device_price, third_party, custom, break_slot_count, count(*) AS breaks, (break_slot_count * count(*))::BIGINT AS slots
FROM y GROUP BY sample_rate, user, placement, content_id, genre, language, city, state, platform, carrier, model, nccs, device_price, third_party, custom, break_slot_count
