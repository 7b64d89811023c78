-- Raw object records per entity hashtag, lower-cased, each tag once per record.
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
SELECT tag, count(*) AS records FROM (
  SELECT DISTINCT feed_partition, feed_offset, unnest(list_transform(tags, lambda t: lower(regexp_replace(replace(t, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')))) AS tag FROM e)
GROUP BY tag
