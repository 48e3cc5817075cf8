-- Mixed-radix index of stage, match type and funding; ordinal of the sorted team tier pair.
WITH voc AS (
  SELECT f.feature, unnest(f.vals) AS value FROM match_history,
    unnest([{'feature': 'match_stage', 'vals': match_stage}, {'feature': 'match_type', 'vals': match_type},
            {'feature': 'vod_type', 'vals': vod_type}]) AS t(f)
), v AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS idx
  FROM (SELECT DISTINCT feature, value FROM voc WHERE value IS NOT NULL AND value <> '<unk>')
), n AS (SELECT feature, count(*) + 1 AS n FROM v GROUP BY feature),
m AS (SELECT DISTINCT ON (content_id) content_id, match_stage[1] AS s, match_type[1] AS t, vod_type[1] AS o, teams_tier FROM match_history ORDER BY content_id),
t AS (SELECT m.*, list_transform(coalesce(teams_tier, []), lambda x: regexp_extract(x, '^tier([0-9]+)$', 1)) AS nums FROM m)
SELECT t.content_id,
  ((coalesce(vs.idx, 0) * (SELECT n FROM n WHERE feature = 'match_type') + coalesce(vt.idx, 0)) * (SELECT n FROM n WHERE feature = 'vod_type')
    + coalesce(vo.idx, 0))::BIGINT AS cross,
  CASE WHEN len(nums) = 2 AND list_bool_and(list_transform(nums, lambda x: x <> ''))
       THEN (least(nums[1]::INT, nums[2]::INT) * 10 + greatest(nums[1]::INT, nums[2]::INT))::INT END AS tier_pair
FROM t LEFT JOIN v vs ON vs.feature = 'match_stage' AND vs.value = t.s
  LEFT JOIN v vt ON vt.feature = 'match_type' AND vt.value = t.t
  LEFT JOIN v vo ON vo.feature = 'vod_type' AND vo.value = t.o
