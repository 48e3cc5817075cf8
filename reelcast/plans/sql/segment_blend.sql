-- Free and paid watching rates blended 0.75/0.25, paid rate recovered from the reach rate, free weight.
WITH r AS (
  SELECT content_id,
    CASE WHEN frees_watching_match_rate >= 0 THEN frees_watching_match_rate END AS a,
    CASE WHEN subscribers_watching_match_rate >= 0 THEN subscribers_watching_match_rate END AS b,
    CASE WHEN reach_rate >= 0 THEN reach_rate END AS blend,
    CASE WHEN total_frees_number >= 0 THEN total_frees_number END AS ca,
    CASE WHEN total_subscribers_number >= 0 THEN total_subscribers_number END AS cb
  FROM match_history)
SELECT content_id, 0.75 * a + 0.25 * b AS mixed, (blend - 0.75 * a) / 0.25 AS recovered_b,
  CASE WHEN ca + cb <> 0 THEN ca / (ca + cb) END AS weight_a
FROM r
