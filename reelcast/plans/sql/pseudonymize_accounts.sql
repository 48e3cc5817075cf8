-- One-way digest and compact id per distinct account.
SELECT hid, sha256(hid) AS account_hash, ('0x' || substr(md5(hid), 1, 15))::BIGINT % 2147483645 AS small_id
FROM (SELECT DISTINCT hid FROM subscriptions WHERE hid IS NOT NULL)
