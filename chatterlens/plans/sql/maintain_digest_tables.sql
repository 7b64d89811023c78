-- Rows kept and expired per table and day when the digest of all records up to as_of is compacted.
WITH p AS (
  SELECT feed_partition, feed_offset, arrival_ts::TIMESTAMP AS arrival_ts, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM reduced_feed WHERE arrival_ts <= TIMESTAMPTZ '2026-05-05 11:30:00+00'
), t AS (
  SELECT feed_partition, feed_offset, arrival_ts, j->>'$.id' AS id,
         make_timestamp((j->>'$.date')::BIGINT * 1000) AS date,
         j->>'$.user' AS "user", j->>'$.content' AS content
  FROM p
  WHERE j IS NOT NULL AND list_sort(json_keys(j)) = ['content', 'date', 'id', 'user']
    AND json_type(j, '$.id') = 'VARCHAR' AND json_type(j, '$.date') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.user') = 'VARCHAR' AND json_type(j, '$.content') = 'VARCHAR'
), keyed AS (
  SELECT 'tweets' AS table_name, id AS k, date, max(arrival_ts) AS written_at FROM t GROUP BY ALL
  UNION ALL SELECT 'statistics', id, date, max(arrival_ts) FROM t GROUP BY ALL
  UNION ALL SELECT 'sentiments', '', date_trunc('minute', date) + INTERVAL 1 MINUTE, max(arrival_ts) FROM t GROUP BY ALL
  UNION ALL SELECT 'hashtags', tag, date, max(arrival_ts) FROM (
    SELECT unnest(list_filter(string_split(replace(translate(lower(regexp_replace(replace(content, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), ',.!?:;', ''), chr(10), ' '), ' '),
                     lambda x: starts_with(x, '#'))) AS tag,
           date_trunc('minute', date) + INTERVAL 1 MINUTE AS date, arrival_ts FROM t) GROUP BY ALL
), marked AS (
  SELECT *, table_name = 'tweets' OR written_at > TIMESTAMP '2026-05-05 11:30:00' - INTERVAL 86400 SECOND AS alive FROM keyed
)
SELECT table_name, date::DATE AS day, count(*) FILTER (alive) AS kept, count(*) FILTER (NOT alive) AS expired
FROM marked GROUP BY ALL
