-- Catalogue content id of each requested match by local date and team names, else a placeholder.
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
vocab AS (SELECT DISTINCT lower(trim(t)) AS value FROM match_history, unnest(teams) AS u(t) WHERE lower(trim(t)) <> '<unk>' AND t IS NOT NULL),
names AS (SELECT DISTINCT name FROM (SELECT team1 AS name FROM req UNION ALL SELECT team2 FROM req) WHERE name IS NOT NULL),
fix AS (
  SELECT n.name,
    CASE WHEN n.name IN (SELECT value FROM vocab) THEN n.name
         ELSE coalesce((SELECT min(v.value) FROM vocab v WHERE levenshtein(n.name, v.value) = 1), n.name) END AS corrected,
    n.name NOT IN (SELECT value FROM vocab) AND EXISTS (SELECT 1 FROM vocab v WHERE levenshtein(n.name, v.value) = 1) AS changed
  FROM names n),
live AS (
  SELECT DISTINCT contentid AS content_id, title, to_timestamp(startdate) AS start_time
  FROM match_catalogue
  WHERE lower(gamename) = 'cricket' AND NOT hidden AND NOT deleted AND NOT replay AND NOT highlight
    AND title IS NOT NULL AND lower(title) LIKE '% vs %'
    AND NOT (lower(title) LIKE '%mock%' OR lower(title) LIKE '%test%' OR lower(title) LIKE '%warm-up%' OR lower(title) LIKE '%warm up%')
),
rq AS (
  SELECT r.tournament_id, r.match_id, r.match_date, coalesce(f1.corrected, r.team1) AS team1, coalesce(f2.corrected, r.team2) AS team2
  FROM req r LEFT JOIN fix f1 ON f1.name = r.team1 LEFT JOIN fix f2 ON f2.name = r.team2
), cand AS (
  SELECT rq.tournament_id, rq.match_id, min(l.content_id) AS cid FROM rq
  JOIN live l ON timezone('UTC', l.start_time + INTERVAL 330 MINUTE)::DATE = rq.match_date
  WHERE contains(lower(l.title), concat_ws(' vs ', rq.team1, rq.team2)) OR contains(lower(l.title), concat_ws(' vs ', rq.team2, rq.team1))
  GROUP BY ALL
)
SELECT rq.tournament_id, rq.match_id, coalesce(cid, strftime(rq.match_date, '%Y-%m-%d') || '#-#' || rq.match_id::VARCHAR) AS content_id,
  cid IS NOT NULL AS matched
FROM rq LEFT JOIN cand USING (tournament_id, match_id)
