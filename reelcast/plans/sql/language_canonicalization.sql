-- Canonical viewing language per distinct (device, language, audio language).
WITH t AS (SELECT DISTINCT dw_d_id, language AS raw_language, audio_language AS raw_audio_language FROM watch_events),
c AS (
  SELECT *, lower(trim(raw_language)) AS l, lower(trim(raw_audio_language)) AS a FROM t
), k AS (
  SELECT *,
    CASE WHEN l IS NULL OR l IN ('', 'na', 'unknown language') THEN 'unknown'
         WHEN starts_with(l, 'hin') OR starts_with(l, 'हिं') THEN 'hindi' WHEN starts_with(l, 'eng') THEN 'english'
         WHEN starts_with(l, 'tam') OR starts_with(l, 'தமி') THEN 'tamil' WHEN starts_with(l, 'tel') THEN 'telugu'
         WHEN starts_with(l, 'kan') THEN 'kannada' WHEN starts_with(l, 'ben') THEN 'bengali'
         WHEN starts_with(l, 'mar') THEN 'marathi' WHEN starts_with(l, 'mal') THEN 'malayalam' ELSE l END AS cl,
    CASE WHEN a IS NULL OR a IN ('', 'na', 'unknown language') THEN 'unknown'
         WHEN starts_with(a, 'hin') OR starts_with(a, 'हिं') THEN 'hindi' WHEN starts_with(a, 'eng') THEN 'english'
         WHEN starts_with(a, 'tam') OR starts_with(a, 'தமி') THEN 'tamil' WHEN starts_with(a, 'tel') THEN 'telugu'
         WHEN starts_with(a, 'kan') THEN 'kannada' WHEN starts_with(a, 'ben') THEN 'bengali'
         WHEN starts_with(a, 'mar') THEN 'marathi' WHEN starts_with(a, 'mal') THEN 'malayalam' ELSE a END AS ca
  FROM c
)
SELECT dw_d_id, raw_language, raw_audio_language,
  CASE WHEN (CASE WHEN cl = 'unknown' THEN ca ELSE cl END) <> 'unknown' THEN (CASE WHEN cl = 'unknown' THEN ca ELSE cl END)
       WHEN dw_d_id IS NULL THEN 'unknown'
       WHEN ('0x' || substr(md5(dw_d_id), 1, 15))::BIGINT % 2 = 0 THEN 'hindi' ELSE 'english' END AS language
FROM k
