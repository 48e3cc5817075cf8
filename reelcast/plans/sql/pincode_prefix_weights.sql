-- Weight of every leading postal-code prefix, ranked within its length.
WITH p AS (SELECT trim(pincode) AS p FROM ad_events WHERE pincode IS NOT NULL),
x AS (SELECT substr(p, 1, n) AS prefix FROM p, range(3, 10) AS r(n) WHERE n <= length(p)),
w AS (SELECT prefix, length(prefix)::INT AS length, count(*) AS weight FROM x GROUP BY prefix)
SELECT prefix, length, weight, row_number() OVER (PARTITION BY length ORDER BY weight DESC, prefix)::INT AS rank FROM w
