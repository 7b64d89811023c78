-- Word-cloud terms of every stored hashtag row, stop words and short pieces dropped.
WITH pieces AS (
  SELECT hashtag, lower(p) AS term FROM (SELECT hashtag, unnest(regexp_split_to_array(hashtag, '[ ''()*":;\[\]|{},.!?-]+')) AS p FROM hashtag_store)
), terms AS (
  SELECT hashtag, term FROM pieces
  WHERE length(term) > 1 AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE contains(s.word, pieces.term))
)
SELECT hashtag, term FROM terms
