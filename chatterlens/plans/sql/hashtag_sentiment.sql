-- Stored tweets per hashtag and how they spread over the sentiment classes.
WITH tw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date
      ORDER BY written_at DESC, batch_id DESC NULLS LAST, "user" DESC, content DESC) AS rn
    FROM tweet_store) WHERE rn = 1), t AS (
  SELECT 0 AS feed_partition, row_number() OVER () AS feed_offset, written_at AS arrival_ts, id, date, content FROM tw
), s AS (
  SELECT feed_partition, feed_offset, date, arrival_ts,
         list_filter(list_transform(regexp_extract_all(content, '[^.!?]+[.!?]*'),
                                    lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))), lambda x: x <> '') AS sents
  FROM t
), sp AS (
  SELECT feed_partition, feed_offset, date, arrival_ts,
         unnest(sents) AS sentence, generate_subscripts(sents, 1) - 1 AS pos
  FROM s
), w AS (
  SELECT feed_partition, feed_offset, pos, regexp_extract_all(lower(regexp_replace(replace(sentence, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[a-z]+') AS ws FROM sp
), wi AS (
  SELECT feed_partition, feed_offset, pos, ws, unnest(ws) AS word, generate_subscripts(ws, 1) AS i FROM w
), ss AS (
  SELECT wi.feed_partition, wi.feed_offset, wi.pos,
         sum(coalesce(l.weight, 0) * CASE WHEN i > 1 AND ws[i - 1] IN ('not', 'no', 'never') THEN -1 ELSE 1 END) AS total
  FROM wi LEFT JOIN sentiment_lexicon l ON l.word = wi.word
  GROUP BY ALL
), sc AS (
  SELECT sp.*, CASE WHEN coalesce(total, 0) <= -3 THEN 0 WHEN coalesce(total, 0) <= -1 THEN 1
                    WHEN coalesce(total, 0) = 0 THEN 2 WHEN coalesce(total, 0) <= 2 THEN 3 ELSE 4 END AS class,
         length(sentence) AS length
  FROM sp LEFT JOIN ss USING (feed_partition, feed_offset, pos)
), best AS (
  SELECT feed_partition, feed_offset, class FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_partition, feed_offset ORDER BY length DESC, pos) AS rn FROM sc)
  WHERE rn = 1
), scored AS (
  SELECT t.feed_partition, t.feed_offset, t.id, t.date, t.arrival_ts, coalesce(best.class, 2) AS score
  FROM t LEFT JOIN best USING (feed_partition, feed_offset)
), used AS (
  SELECT feed_offset, unnest(list_distinct(list_filter(string_split(replace(translate(lower(regexp_replace(replace(content, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), ',.!?:;', ''), chr(10), ' '), ' '),
                     lambda x: starts_with(x, '#')))) AS hashtag FROM t
)
SELECT hashtag, count(*) AS tweets, count(*) FILTER (score = 0) AS hostile, count(*) FILTER (score = 1) AS negative,
       count(*) FILTER (score = 2) AS neutral, count(*) FILTER (score = 3) AS positive,
       count(*) FILTER (score = 4) AS very_positive
FROM used JOIN scored USING (feed_offset) GROUP BY hashtag
