-- Word-cloud font sizes from 10 to 100 and the rank of each term.
WITH pieces AS (
  SELECT hashtag, lower(p) AS term FROM (SELECT hashtag, unnest(regexp_split_to_array(hashtag, '[ ''()*":;\[\]|{},.!?-]+')) AS p FROM hashtag_store)
), terms AS (
  SELECT hashtag, term FROM pieces
  WHERE length(term) > 1 AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE contains(s.word, pieces.term))
), f AS (SELECT term AS word, count(*) AS n FROM terms GROUP BY 1)
SELECT word, n, 10 + 90 * n / max(n) OVER () AS size, floor(10 + 90 * n / max(n) OVER ())::INTEGER AS font_px,
       row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank
FROM f
