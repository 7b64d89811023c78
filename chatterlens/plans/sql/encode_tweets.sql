-- Wire JSON of each stored tweet, the date in epoch milliseconds.
WITH tw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date
      ORDER BY written_at DESC, batch_id DESC NULLS LAST, "user" DESC, content DESC) AS rn
    FROM tweet_store) WHERE rn = 1)
SELECT id, date, json_object('id', id, 'date', epoch_ms(date), 'user', "user", 'content', content)::VARCHAR AS value FROM tw
