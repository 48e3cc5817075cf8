-- Daily distinct-break series per placement.
WITH e AS (
  SELECT *, CASE WHEN ad_placement IS NULL THEN 'NULL'
                 WHEN upper(ad_placement) IN ('BILLBOARD_HOME', 'SKINNY_HOME', 'PREROLL', 'MIDROLL') THEN upper(ad_placement)
                 ELSE 'OTHERS' END AS placement FROM ad_events
), c AS (
  SELECT cd, placement, content_id, count(DISTINCT (request_id, break_id)) FILTER (WHERE request_id IS NOT NULL AND break_id IS NOT NULL) AS inventory,
    count(DISTINCT request_id) AS requests
  FROM e WHERE NOT (placement = 'PREROLL' AND coalesce(lower(content_type) = 'sport_live', false)) GROUP BY ALL)
SELECT cd::DATE AS ds, placement, sum(inventory) AS y, sum(requests) AS requests FROM c GROUP BY ALL
