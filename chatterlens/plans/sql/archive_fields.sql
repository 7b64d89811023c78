-- Typed archive fields of each raw JSON-object record.
WITH p AS (
  SELECT feed_partition, feed_offset, value::JSON AS j FROM tweet_feed
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), e AS (
  SELECT feed_partition, feed_offset, j,
         CASE WHEN json_type(j, '$.entities.hashtags') = 'ARRAY' THEN
           list_filter(list_transform(json_extract(j, '$.entities.hashtags[*]'),
             lambda h: CASE WHEN json_type(h, '$.text') = 'VARCHAR' THEN h->>'$.text' END), lambda x: x IS NOT NULL)
         END AS tags
  FROM p
)
SELECT feed_partition, feed_offset,
       TRY_CAST(CASE WHEN json_type(j, '$."@timestamp"') = 'VARCHAR' THEN j->>'$."@timestamp"' END AS TIMESTAMPTZ) AS ingest_ts,
       CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j->>'$.text' END AS text,
       CASE WHEN json_type(j, '$.user.description') = 'VARCHAR' THEN j->>'$.user.description' END AS user_description,
       CASE WHEN json_type(j, '$.coordinates.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j->>'$.coordinates.coordinates[0]')::DOUBLE END AS lon,
       CASE WHEN json_type(j, '$.coordinates.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j->>'$.coordinates.coordinates[1]')::DOUBLE END AS lat,
       tags AS hashtags,
       CASE WHEN json_type(j, '$.retweeted_status.text') = 'VARCHAR' THEN j->>'$.retweeted_status.text' END AS retweeted_text
FROM e
