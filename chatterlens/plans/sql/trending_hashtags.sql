-- The ten most used live hashtags of each stored minute.
WITH hs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hashtag, date
      ORDER BY written_at DESC, batch_id DESC NULLS LAST, counts DESC) AS rn
    FROM hashtag_store WHERE written_at > TIMESTAMPTZ '2026-05-05 11:30:00+00' - INTERVAL 86400 SECOND AND written_at <= TIMESTAMPTZ '2026-05-05 11:30:00+00') WHERE rn = 1)
SELECT date, rank::INTEGER AS rank, hashtag, counts FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY counts DESC, hashtag) AS rank FROM hs)
WHERE rank <= 10
