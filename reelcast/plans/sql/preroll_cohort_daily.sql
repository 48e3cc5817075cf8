-- Live pre-roll opportunities and reach per normalised dimension tuple on the busiest ad-event day.
WITH day AS (SELECT cd FROM ad_events GROUP BY cd ORDER BY count(*) DESC, cd DESC LIMIT 1)
SELECT lower(split_part(demo_gender, ',', 1)) AS gender, lower(split_part(demo_age_range, ',', 1)) AS age_bucket,
  lower(city) AS city, lower(state) AS state, lower(location_cluster) AS location_cluster, lower(pincode) AS pincode,
  lower(ibt) AS interest, lower(device_brand) AS device_brand, lower(device_model) AS device_model,
  CASE WHEN lower(trim(content_language)) IS NULL OR lower(trim(content_language)) = '' THEN 'unknown' ELSE lower(trim(content_language)) END AS language,
  CASE WHEN lower(device_carrier) LIKE '%bsnl%' THEN 'bsnl' WHEN lower(device_carrier) LIKE '%vodafone%' THEN 'vodafone'
       WHEN lower(device_carrier) LIKE '%vi%' THEN 'vi' WHEN lower(device_carrier) LIKE '%idea%' THEN 'idea'
       WHEN lower(device_carrier) LIKE '%airtel%' THEN 'airtel' WHEN lower(device_carrier) LIKE '%jio%' THEN 'jio'
       ELSE 'other' END AS primary_sim,
  lower(device_network_data) AS data_sim, lower(device_platform) AS platform, lower(device_os_version) AS os,
  lower(device_app_version) AS app_version, lower(user_account_type) AS subscription_type, lower(content_type) AS content_type,
  'cricket' AS content_genre, count(dw_d_id) AS inventory, count(DISTINCT dw_d_id) AS reach
FROM ad_events, day
WHERE ad_events.cd = day.cd AND lower(ad_placement) = 'preroll' AND lower(content_type) = 'sport_live'
GROUP BY ALL
