-- Nested sample flags per ad event with a valid advertising id.
SELECT request_id, break_id, adv_id, h % 4 = 1 AS in_4, h % 100 = 1 AS in_100, h % 300 = 1 AS in_300
FROM (SELECT *, ('0x' || substr(md5(adv_id), 1, 15))::BIGINT AS h FROM ad_events
      WHERE adv_id IS NOT NULL AND NOT regexp_full_match(adv_id, '[0-]*'))
