-- Catalogue genre, show, title and channel per ad event.
WITH cat AS (
  SELECT DISTINCT * FROM (
    SELECT DISTINCT contentid, showcontentid, primarygenre, title, channelname FROM ondemand_catalogue
    UNION ALL
    SELECT contentid, NULL, 'cricket', title, NULL FROM match_catalogue)
)
SELECT adv_id, dw_d_id, request_id, break_id, content_id, cd,
  coalesce(lower(primarygenre), '') AS genre, coalesce(lower(showcontentid), '') AS show_id,
  coalesce(lower(cat.title), '') AS title, coalesce(lower(channelname), '') AS channel
FROM ad_events LEFT JOIN cat ON content_id = contentid
