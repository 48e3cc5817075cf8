-- Real live cricket matches from the content catalogue.
SELECT DISTINCT contentid AS content_id, tournamentid AS tournament_id, sportsseasonid AS season_id,
  sportsseasonname AS season_name, title, to_timestamp(startdate) AS start_time, to_timestamp(enddate) AS end_time, premium
FROM match_catalogue
WHERE lower(gamename) = 'cricket' AND NOT hidden AND NOT deleted AND NOT replay AND NOT highlight
  AND title IS NOT NULL AND lower(title) LIKE '% vs %'
  AND NOT (lower(title) LIKE '%mock%' OR lower(title) LIKE '%test%' OR lower(title) LIKE '%warm-up%' OR lower(title) LIKE '%warm up%')
