-- Accounts by the date of their first subscription, and their running total.
WITH f AS (SELECT timezone('UTC', min(sub_start_time)::TIMESTAMPTZ + INTERVAL 330 MINUTE)::DATE AS ds FROM subscriptions WHERE hid IS NOT NULL GROUP BY hid)
SELECT ds, count(*) AS new_accounts, sum(count(*)) OVER (ORDER BY ds)::BIGINT AS accounts FROM f GROUP BY ds
