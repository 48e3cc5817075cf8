-- Sorted distinct languages and platforms seen per content.
SELECT content_id,
  coalesce(list_sort(list_distinct(list(lower(trim(language))) FILTER (WHERE lower(trim(language)) NOT IN ('', 'na', 'unknown language')))), []) AS languages,
  coalesce(list_sort(list_distinct(list(lower(trim(platform))) FILTER (WHERE lower(trim(platform)) <> ''))), []) AS platforms
FROM watch_events GROUP BY content_id
