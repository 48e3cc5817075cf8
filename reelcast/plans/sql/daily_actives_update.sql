-- Daily distinct, paid and free accounts.
SELECT cd::DATE AS ds, count(DISTINCT dw_p_id) AS vv,
  count(DISTINCT dw_p_id) FILTER (WHERE lower(trim(subscription_status)) IN ('active', 'cancelled', 'graceperiod')) AS sub_vv,
  count(DISTINCT dw_p_id) - count(DISTINCT dw_p_id) FILTER (WHERE lower(trim(subscription_status)) IN ('active', 'cancelled', 'graceperiod')) AS free_vv
FROM daily_watch GROUP BY cd
