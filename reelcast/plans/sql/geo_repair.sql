-- Repaired city and state per distinct raw pair.
WITH r AS (
  SELECT city AS raw_city, state AS raw_state,
    CASE WHEN lower(trim(city)) IN ('', 'na') THEN NULL ELSE lower(trim(city)) END AS c,
    CASE WHEN lower(trim(state)) IN ('', 'na') THEN NULL ELSE lower(trim(state)) END AS s
  FROM watch_events
), city_n AS (SELECT c, count(*) AS n FROM r WHERE c IS NOT NULL GROUP BY c),
pair_n AS (SELECT c, s, count(*) AS n FROM r WHERE c IS NOT NULL AND s IS NOT NULL GROUP BY ALL),
valid AS (SELECT p.c, p.s FROM pair_n p JOIN city_n USING (c) WHERE p.n >= 0.05 * city_n.n),
dflt AS (SELECT c, arg_min(s, (-n, s)) AS ds FROM pair_n GROUP BY c),
pairs AS (SELECT DISTINCT raw_city, raw_state, c, s FROM r)
SELECT raw_city AS city, raw_state AS state,
  CASE WHEN v.c IS NOT NULL THEN p.c WHEN d.ds IS NOT NULL THEN p.c ELSE 'other' END AS repaired_city,
  CASE WHEN v.c IS NOT NULL THEN p.s WHEN d.ds IS NOT NULL THEN d.ds ELSE 'other' END AS repaired_state
FROM pairs p LEFT JOIN valid v ON p.c = v.c AND p.s = v.s LEFT JOIN dflt d ON p.c = d.c
