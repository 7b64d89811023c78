-- Each valid reduced tweet with the bounds of its minute window.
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

SELECT feed_partition, feed_offset, date, date_trunc('minute', date) AS window_start, date_trunc('minute', date) + INTERVAL 1 MINUTE AS window_end FROM t
