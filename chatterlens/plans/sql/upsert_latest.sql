-- The hashtag write log resolved to the latest write per (hashtag, date).
SELECT hashtag, date, counts, written_at, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY hashtag, date
    ORDER BY written_at DESC, batch_id DESC NULLS LAST, counts DESC) AS rn
  FROM hashtag_store) WHERE rn = 1
