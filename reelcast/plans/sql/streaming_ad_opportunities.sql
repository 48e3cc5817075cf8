-- Hourly opportunities, distinct breaks and distinct devices per placement.
SELECT cd, hr, CASE WHEN ad_placement IS NULL THEN 'NULL'
                    WHEN upper(ad_placement) IN ('BILLBOARD_HOME', 'SKINNY_HOME', 'PREROLL', 'MIDROLL') THEN upper(ad_placement)
                    ELSE 'OTHERS' END AS placement,
  count(*) AS opportunities,
  count(DISTINCT (request_id, break_id)) FILTER (WHERE request_id IS NOT NULL AND break_id IS NOT NULL) AS breaks,
  count(DISTINCT dw_d_id) AS devices
FROM ad_events GROUP BY ALL
