-- Event days: a label per match day, home-team days and tournament date ranges.
WITH d AS (SELECT max(timezone('UTC', fetched_at)::DATE) AS run_date FROM forecast_requests),
s AS (
  SELECT request_id, fetched_at, body::JSON AS j FROM forecast_requests, d
  WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND timezone('UTC', fetched_at)::DATE <= d.run_date
), m AS (
  SELECT request_id, fetched_at, (j->>'tournamentId')::BIGINT AS tournament_id, j->>'tournamentType' AS tournament_type, j->>'seasonName' AS season_name,
    unnest(from_json(coalesce(j->'matchDetails', j->'matchDetailsResponses'), '["JSON"]')) AS mj
  FROM s
), f AS (
  SELECT *, coalesce(mj->'teams', mj->'team', mj->'teamResponses') AS tj,
    lower(mj->>'matchType') AS mt, lower(trim(mj->>'publicHoliday')) AS hol, mj->'contentLanguages' AS cl
  FROM m
), r AS (
  SELECT tournament_id, (mj->>'matchId')::BIGINT AS match_id, request_id, fetched_at, tournament_type, season_name, mj->>'matchType' AS match_type,
    (mj->>'matchDate')::DATE AS match_date, (mj->>'matchStartHour')::INT AS start_hour,
    CASE WHEN mt LIKE '%group%' THEN 'group' WHEN mt LIKE '%knockout%' THEN 'final' ELSE lower(trim(mj->>'matchType')) END AS stage,
    lower(trim(tj->0->>'name')) AS team1, lower(trim(tj->1->>'name')) AS team2,
    CASE WHEN starts_with(lower(trim(tj->0->>'tier')), 'tier') THEN lower(trim(tj->0->>'tier')) ELSE 'tier' || lower(trim(tj->0->>'tier')) END AS tier1,
    CASE WHEN starts_with(lower(trim(tj->1->>'tier')), 'tier') THEN lower(trim(tj->1->>'tier')) ELSE 'tier' || lower(trim(tj->1->>'tier')) END AS tier2,
    CASE WHEN json_type(cl) = 'ARRAY' THEN from_json(cl, '["VARCHAR"]')
         WHEN cl IS NULL OR trim(cl->>'$') = '' THEN []::VARCHAR[]
         ELSE list_filter(list_transform(string_split(cl->>'$', ','), lambda x: trim(x)), lambda x: x <> '') END AS languages,
    CASE hol WHEN 'true' THEN true WHEN 'false' THEN false END AS holiday,
    (mj->>'fixedBreak')::BIGINT * (mj->>'averageBreakDuration')::BIGINT + (mj->>'adhocBreak')::BIGINT * (mj->>'adhocBreakDuration')::BIGINT AS break_seconds,
    (mj->>'estimatedMatchDuration')::INT AS duration_minutes,
    (mj->>'matchDate')::DATE >= (SELECT run_date FROM d) AS to_forecast
  FROM f
),
req AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY tournament_id, match_id ORDER BY fetched_at DESC, request_id DESC) AS rn FROM r)
WHERE rn = 1
),
kept AS (SELECT * FROM req WHERE NOT coalesce(contains(lower(match_type), 'abandon'), false)),
per AS (SELECT match_date AS ds, max(lower(season_name)) AS holiday, bool_or(team1 = 'arvandia' OR team2 = 'arvandia') AS home FROM kept GROUP BY match_date),
rng AS (SELECT tournament_id, max(lower(season_name)) AS s, min(match_date) AS a, max(match_date) AS b FROM kept GROUP BY tournament_id)
SELECT ds, holiday, 0 AS lower_window, 0 AS upper_window FROM per
UNION ALL
SELECT ds, holiday || '_home', 0, 0 FROM per WHERE home
UNION ALL
SELECT a, s || '_range', 0, (b - a)::INT FROM rng
