-- The live sentiment series packed as aligned arrays and JSON, newest first.
WITH ssl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY written_at DESC, batch_id DESC NULLS LAST, hostile DESC, negative DESC, neutral DESC, positive DESC, very_positive DESC NULLS LAST) AS rn
    FROM sentiment_store WHERE written_at > TIMESTAMPTZ '2026-05-05 11:30:00+00' - INTERVAL 86400 SECOND AND written_at <= TIMESTAMPTZ '2026-05-05 11:30:00+00') WHERE rn = 1), a AS (
  SELECT CAST(count(*) AS INTEGER) AS length,
         coalesce(list(strftime(date, '%a %b %d %H:%M:%S UTC %Y') ORDER BY date DESC), []) AS d,
         coalesce(list(hostile::DOUBLE ORDER BY date DESC), []) AS h,
         coalesce(list(negative::DOUBLE ORDER BY date DESC), []) AS n,
         coalesce(list(neutral::DOUBLE ORDER BY date DESC), []) AS u,
         coalesce(list(positive::DOUBLE ORDER BY date DESC), []) AS p FROM ssl)
SELECT length, d AS date, h AS hostile, n AS negative, u AS neutral, p AS positive,
       json_object('length', length, 'date', d, 'hostile', h, 'negative', n, 'neutral', u, 'positive', p)::VARCHAR AS json FROM a
