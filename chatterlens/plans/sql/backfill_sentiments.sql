-- Stored sentiment minutes, and the missing ones counted again from the published raw records.
WITH p AS (
  SELECT feed_partition, feed_offset, arrival_ts, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM tweet_feed
), f AS (
  SELECT *,
    CASE WHEN json_type(j, '$.id_str') = 'VARCHAR' THEN j->>'$.id_str' END AS id_str,
    CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' THEN j->>'$.created_at' END AS created_at,
    CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j->>'$.text' END AS text,
    json_type(j, '$.user') AS user_type,
    coalesce(json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
      AND coalesce(json_type(j, '$.user.followers_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
      AND coalesce(json_type(j, '$.user.name') = 'VARCHAR', false)
      AND coalesce(json_type(j, '$.user.screen_name') = 'VARCHAR', false)
      AND coalesce(json_type(j, '$.user.lang') = 'VARCHAR', false) AS user_ok,
    j->>'$.user.name' AS name
  FROM p
), d AS (
  SELECT *,
    CASE WHEN regexp_full_match(created_at,
      '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
      THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') END AS date
  FROM f
), r AS (
  SELECT *,
    CASE WHEN j IS NULL THEN 'malformed json'
         WHEN id_str IS NULL OR created_at IS NULL OR text IS NULL THEN 'malformed tweet'
         WHEN date IS NULL THEN 'malformed date'
         WHEN user_type IS NULL THEN 'malformed user field'
         WHEN user_type <> 'OBJECT' THEN 'malformed tweet'
         WHEN NOT user_ok THEN 'malformed user' END AS reason
  FROM d
), kw AS (
  SELECT DISTINCT lower(replace(regexp_replace(keyword, '^\s+|\s+$', '', 'g'), 'İ', 'i' || chr(775))) AS k
  FROM tracked_keywords
), m AS (
  SELECT r.*, EXISTS (SELECT 1 FROM kw WHERE k <> ''
                      AND contains(lower(replace(r.text, 'İ', 'i' || chr(775))), k)) AS matched
  FROM r
), t AS (
  SELECT feed_partition, feed_offset, arrival_ts::TIMESTAMP AS arrival_ts, id_str AS id, date::TIMESTAMP AS date,
         name AS "user", text AS content
  FROM m WHERE reason IS NULL AND matched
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
), c AS (
  SELECT date_trunc('minute', date) + INTERVAL 1 MINUTE AS date,
         count(*) FILTER (score = 0) AS hostile, count(*) FILTER (score = 1) AS negative,
         count(*) FILTER (score = 2) AS neutral, count(*) FILTER (score = 3) AS positive,
         count(*) FILTER (score = 4) AS very_positive
  FROM scored GROUP BY 1
), ssa AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY written_at DESC, batch_id DESC NULLS LAST, hostile DESC, negative DESC, neutral DESC, positive DESC, very_positive DESC NULLS LAST) AS rn
    FROM sentiment_store) WHERE rn = 1), g AS (
  SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 MINUTE)) AS date FROM ssa
)
SELECT date, hostile, negative, neutral, positive, very_positive, false AS recounted FROM ssa
UNION ALL
SELECT g.date, coalesce(hostile, 0), coalesce(negative, 0), coalesce(neutral, 0), coalesce(positive, 0),
       coalesce(very_positive, 0), true
FROM (SELECT date::TIMESTAMP AS date FROM g ANTI JOIN ssa USING (date)) g LEFT JOIN c USING (date)
