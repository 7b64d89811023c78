-- The tweets log compacted to one row per (id, date), with its UTC day.
WITH tw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date
      ORDER BY written_at DESC, batch_id DESC NULLS LAST, "user" DESC, content DESC) AS rn
    FROM tweet_store) WHERE rn = 1)
SELECT id, date, "user", content, written_at, batch_id, CAST(date AS DATE) AS day FROM tw
