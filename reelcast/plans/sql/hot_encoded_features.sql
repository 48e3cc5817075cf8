-- Count-valued multi-hot vector per match and feature over the feature vocabulary.
WITH vocab AS (
WITH e AS (
  SELECT f.feature, unnest(f.vals) AS value FROM match_history,
    unnest([{'feature': 'vod_type', 'vals': vod_type}, {'feature': 'match_stage', 'vals': match_stage},
            {'feature': 'tournament_name', 'vals': tournament_name}, {'feature': 'match_type', 'vals': match_type},
            {'feature': 'if_contain_home_team', 'vals': if_contain_home_team}, {'feature': 'if_holiday', 'vals': if_holiday},
            {'feature': 'match_time', 'vals': match_time}, {'feature': 'if_weekend', 'vals': if_weekend},
            {'feature': 'tournament_type', 'vals': tournament_type}, {'feature': 'teams', 'vals': teams},
            {'feature': 'continents', 'vals': continents}, {'feature': 'teams_tier', 'vals': teams_tier},
            {'feature': 'free_timer', 'vals': free_timer}]) AS t(f)
), v AS (SELECT DISTINCT feature, value FROM e WHERE value IS NOT NULL AND value <> '<unk>')
SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value)::INT AS idx FROM v
UNION ALL
SELECT unnest(['vod_type', 'match_stage', 'tournament_name', 'match_type', 'if_contain_home_team', 'if_holiday',
               'match_time', 'if_weekend', 'tournament_type', 'teams', 'continents', 'teams_tier', 'free_timer']), '<unk>', 0
), info AS (
  SELECT feature, count(*) AS size, count(*) FILTER (WHERE value <> '<unk>' AND value NOT IN ('0', '1')) = 0 AS binary FROM vocab GROUP BY feature
), el AS (
  SELECT content_id, f.feature, unnest(f.vals) AS value FROM match_history, unnest([{'feature': 'vod_type', 'vals': vod_type}, {'feature': 'match_stage', 'vals': match_stage}, {'feature': 'tournament_name', 'vals': tournament_name}, {'feature': 'match_type', 'vals': match_type}, {'feature': 'if_contain_home_team', 'vals': if_contain_home_team}, {'feature': 'if_holiday', 'vals': if_holiday}, {'feature': 'match_time', 'vals': match_time}, {'feature': 'if_weekend', 'vals': if_weekend}, {'feature': 'tournament_type', 'vals': tournament_type}, {'feature': 'teams', 'vals': teams}, {'feature': 'continents', 'vals': continents}, {'feature': 'teams_tier', 'vals': teams_tier}, {'feature': 'free_timer', 'vals': free_timer}]) AS t(f)
), idx AS (
  SELECT el.content_id, el.feature, list(coalesce(v.idx, 0)) AS idxs, list(el.value) AS vals
  FROM el LEFT JOIN vocab v ON v.feature = el.feature AND v.value = el.value WHERE el.value IS NOT NULL GROUP BY ALL
), grid AS (SELECT DISTINCT m.content_id, i.feature, i.size, i.binary FROM match_history m, info i)
SELECT g.content_id, g.feature,
  CASE WHEN g.binary THEN [CASE WHEN list_contains(coalesce(x.vals, []), '1') THEN 1.0 ELSE 0.0 END]
       ELSE list_transform(range(g.size), lambda i: len(list_filter(coalesce(x.idxs, []), lambda y: y = i))::DOUBLE) END AS vector
FROM grid g LEFT JOIN idx x ON x.content_id = g.content_id AND x.feature = g.feature
