-- Archived records with the term 'deal' as a token of a text field and lang 'en'.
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
), f AS (
  SELECT feed_partition, feed_offset, CASE WHEN json_type(j, '$.id_str') = 'VARCHAR' THEN j->>'$.id_str' END AS id_str, CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN j->>'$.lang' END AS lang,
         list_concat([CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j->>'$.text' END, CASE WHEN json_type(j, '$.user.description') = 'VARCHAR' THEN j->>'$.user.description' END, CASE WHEN json_type(j, '$.retweeted_status.text') = 'VARCHAR' THEN j->>'$.retweeted_status.text' END],
                     coalesce(tags, [])) AS texts
  FROM e
)
SELECT feed_partition, feed_offset, id_str FROM f
WHERE lang = 'en' AND list_bool_or(list_transform(texts, lambda x: coalesce(list_contains(list_transform(regexp_extract_all(x, '[\pL\pN]+'), lambda w: lower(w)), 'deal'), false)))
