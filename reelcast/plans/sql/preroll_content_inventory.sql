-- Pre-roll inventory, reach, requests, breaks and slots per content and tier.
SELECT content_id, tier, count(*) AS inventory, count(DISTINCT dw_d_id) AS reach, count(DISTINCT request_id) AS requests,
  count(DISTINCT (request_id, break_id)) AS breaks, sum(break_slot_count) AS slots,
  sum(break_slot_count) / count(DISTINCT (request_id, break_id)) AS slots_per_break,
  CASE WHEN count(DISTINCT dw_d_id) > 0 THEN count(DISTINCT (request_id, break_id)) / count(DISTINCT dw_d_id) END AS sessions_per_viewer
FROM (SELECT *, CASE WHEN user_account_type IS NULL OR user_account_type = '' OR user_account_type LIKE '%SUBSCRIBED_FREE%'
                     THEN 'free' ELSE 'paid' END AS tier FROM ad_events WHERE upper(ad_placement) = 'PREROLL')
GROUP BY content_id, tier
