-- Every hashtag occurrence of the valid reduced tweets.
WITH p AS (
  SELECT feed_partition, feed_offset, arrival_ts::TIMESTAMP AS arrival_ts, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM reduced_feed
), t AS (
  SELECT feed_partition, feed_offset, arrival_ts, j->>'$.id' AS id,
         make_timestamp((j->>'$.date')::BIGINT * 1000) AS date,
         j->>'$.user' AS "user", j->>'$.content' AS content
  FROM p
  WHERE j IS NOT NULL AND list_sort(json_keys(j)) = ['content', 'date', 'id', 'user']
    AND json_type(j, '$.id') = 'VARCHAR' AND json_type(j, '$.date') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.user') = 'VARCHAR' AND json_type(j, '$.content') = 'VARCHAR'
)
, tags AS (
  SELECT feed_partition, feed_offset, date, arrival_ts,
         list_filter(string_split(replace(translate(lower(regexp_replace(replace(content, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), ',.!?:;', ''), chr(10), ' '), ' '),
                     lambda x: starts_with(x, '#')) AS tags
  FROM t
)
SELECT feed_partition, feed_offset, generate_subscripts(tags, 1) - 1 AS pos, unnest(tags) AS hashtag FROM tags
