-- Date and text of the 100 newest stored tweets, ties by id.
WITH tw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date
      ORDER BY written_at DESC, batch_id DESC NULLS LAST, "user" DESC, content DESC) AS rn
    FROM tweet_store) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY date DESC, id) AS INTEGER) AS rank, date, content
FROM tw ORDER BY date DESC, id LIMIT 100
