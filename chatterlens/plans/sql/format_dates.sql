-- Stored tweet dates as response text and HH:mm chart labels.
WITH tw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date
      ORDER BY written_at DESC, batch_id DESC NULLS LAST, "user" DESC, content DESC) AS rn
    FROM tweet_store) WHERE rn = 1)
SELECT id, date, strftime(date, '%a %b %d %H:%M:%S UTC %Y') AS date_text, strftime(date, '%H:%M') AS label FROM tw
