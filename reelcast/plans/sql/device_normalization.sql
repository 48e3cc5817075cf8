-- Normalised carrier, model and platform per ad event.
SELECT request_id, break_id,
  CASE WHEN lower(device_carrier) LIKE '%bsnl%' THEN 'bsnl' WHEN lower(device_carrier) LIKE '%vodafone%' THEN 'vodafone'
       WHEN lower(device_carrier) LIKE '%vi%' THEN 'vi' WHEN lower(device_carrier) LIKE '%idea%' THEN 'idea'
       WHEN lower(device_carrier) LIKE '%airtel%' THEN 'airtel' WHEN lower(device_carrier) LIKE '%jio%' THEN 'jio'
       ELSE 'other' END AS carrier,
  split_part(device_model, '%20', 1) AS model,
  replace(lower(trim(device_platform)), '_', '') AS platform
FROM ad_events
