-- Country each live match is played in, by season and local match date, and the platform's age.
WITH m AS (
  SELECT DISTINCT contentid AS content_id, sportsseasonid AS season_id, sportsseasonname AS season_name, to_timestamp(startdate) AS start_time
  FROM match_catalogue
  WHERE lower(gamename) = 'cricket' AND NOT hidden AND NOT deleted AND NOT replay AND NOT highlight
    AND title IS NOT NULL AND lower(title) LIKE '% vs %'
    AND NOT (lower(title) LIKE '%mock%' OR lower(title) LIKE '%test%' OR lower(title) LIKE '%warm-up%' OR lower(title) LIKE '%warm up%')
), d AS (SELECT *, timezone('UTC', start_time + INTERVAL 330 MINUTE)::DATE AS match_date FROM m),
v AS (
  SELECT d.*, (SELECT arg_max(lower(trim(country)), first_date) FROM season_venues
               WHERE sportsseasonid = season_id AND match_date BETWEEN first_date::DATE AND last_date::DATE) AS venue
  FROM d)
SELECT *, coalesce(venue = 'arvandia', false)::INT AS home_venue,
  CASE WHEN regexp_matches(split_part(season_name, ' ', -1), '^[0-9]{4}$') THEN split_part(season_name, ' ', -1)::INT - 2016 END AS platform_age
FROM v
