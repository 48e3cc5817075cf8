-- Mean daily free and paid actives over each tournament's match dates.
WITH dau AS (
  SELECT cd::DATE AS ds, count(DISTINCT dw_p_id) FILTER (WHERE lower(trim(subscription_status)) IN ('active', 'cancelled', 'graceperiod')) AS sub_vv,
    count(DISTINCT dw_p_id) - count(DISTINCT dw_p_id) FILTER (WHERE lower(trim(subscription_status)) IN ('active', 'cancelled', 'graceperiod')) AS free_vv
  FROM daily_watch GROUP BY cd
), m AS (
  SELECT DISTINCT tournamentid AS tournament_id, timezone('UTC', to_timestamp(startdate) + INTERVAL 330 MINUTE)::DATE AS ds
  FROM match_catalogue
  WHERE lower(gamename) = 'cricket' AND NOT hidden AND NOT deleted AND NOT replay AND NOT highlight
    AND title IS NOT NULL AND lower(title) LIKE '% vs %'
    AND NOT (lower(title) LIKE '%mock%' OR lower(title) LIKE '%test%' OR lower(title) LIKE '%warm-up%' OR lower(title) LIKE '%warm up%')
)
SELECT tournament_id, count(*) AS days, avg(free_vv) AS avg_free, avg(sub_vv) AS avg_paid FROM m JOIN dau USING (ds) GROUP BY tournament_id
