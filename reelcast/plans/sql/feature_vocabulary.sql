-- Index per feature value, '<unk>' reserved as 0.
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
