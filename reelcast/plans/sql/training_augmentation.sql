-- Base, order-reversed and team-masked training rows for the free watching rate.
WITH b AS (SELECT content_id, teams, continents, teams_tier, match_stage, frees_watching_match_rate AS label
           FROM match_history WHERE frees_watching_match_rate IS NOT NULL AND frees_watching_match_rate >= 0)
SELECT content_id, 'base' AS copy, teams, continents, teams_tier, label, 1.0 AS weight FROM b
UNION ALL
SELECT content_id, 'reversed', list_reverse(teams), list_reverse(continents), list_reverse(teams_tier), label, 1.0 FROM b
UNION ALL
SELECT content_id, 'masked', ['<unk>', '<unk>'], continents, teams_tier, label, 0.5 FROM b
WHERE coalesce(list_contains(match_stage, 'knockout') OR list_contains(match_stage, 'final'), false)
