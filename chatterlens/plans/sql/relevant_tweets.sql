-- The ten most relevant tweets of every tracked keyword, ranked by BM25 over all archived texts.
WITH p AS (
  SELECT feed_partition, feed_offset, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM tweet_feed
), t AS (
  SELECT feed_partition, feed_offset, regexp_extract_all(lower(replace(j->>'$.text', 'İ', 'i' || chr(775))), '[\p{L}\p{Nd}]+') AS tokens
  FROM p WHERE json_type(j, '$.text') = 'VARCHAR'
), held AS (SELECT * FROM t WHERE len(tokens) > 0
), post AS (
  SELECT term, feed_partition, feed_offset, count(*) AS f, any_value(l) AS l
  FROM (SELECT feed_partition, feed_offset, len(tokens) AS l, unnest(tokens) AS term FROM held) GROUP BY ALL
), kw AS (
  SELECT DISTINCT lower(replace(regexp_replace(keyword, '^\s+|\s+$', '', 'g'), 'İ', 'i' || chr(775))) AS keyword
  FROM tracked_keywords
), asked AS (SELECT keyword, unnest(list_distinct(regexp_extract_all(keyword, '[\p{L}\p{Nd}]+'))) AS term FROM kw
), df AS (SELECT term, count(*) AS n FROM post GROUP BY 1
), scores AS (
  SELECT keyword, feed_partition, feed_offset,
         round(sum(ln(1 + ((SELECT count(*) FROM held) - n + 0.5) / (n + 0.5)) * 2.2 * f
                   / (f + 0.3 + 0.9 * l / (SELECT avg(len(tokens)) FROM held))), 6) AS score
  FROM asked JOIN post USING (term) JOIN df USING (term) GROUP BY ALL
)
SELECT keyword, rank::INT AS rank, feed_partition, feed_offset, score FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY score DESC, feed_partition, feed_offset) AS rank FROM scores)
WHERE rank <= 10
