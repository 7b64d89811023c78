-- Decoded reduced-feed tweets upserted into the tweets log, latest write per (id, date).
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
), w AS (
  SELECT id, date, "user", content, arrival_ts AS written_at, NULL::BIGINT AS batch_id FROM t
  UNION ALL SELECT id, date::TIMESTAMP, "user", content, written_at::TIMESTAMP, batch_id FROM tweet_store
)
SELECT id, date, "user", content, written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id, date
    ORDER BY written_at DESC, batch_id DESC NULLS LAST, "user" DESC, content DESC) AS rn FROM w)
WHERE rn = 1
