-- Tweets, active names, tag uses and sentiment counts of every minute found in any stored table at as_of.
WITH tw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date
      ORDER BY written_at DESC, batch_id DESC NULLS LAST, "user" DESC, content DESC) AS rn
    FROM tweet_store WHERE written_at <= TIMESTAMPTZ '2026-05-05 11:30:00+00') WHERE rn = 1), twl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date
      ORDER BY written_at DESC, batch_id DESC NULLS LAST, "user" DESC, content DESC) AS rn
    FROM tweet_store WHERE written_at > TIMESTAMPTZ '2026-05-05 11:30:00+00' - INTERVAL 86400 SECOND AND written_at <= TIMESTAMPTZ '2026-05-05 11:30:00+00') WHERE rn = 1), hs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hashtag, date
      ORDER BY written_at DESC, batch_id DESC NULLS LAST, counts DESC) AS rn
    FROM hashtag_store WHERE written_at > TIMESTAMPTZ '2026-05-05 11:30:00+00' - INTERVAL 86400 SECOND AND written_at <= TIMESTAMPTZ '2026-05-05 11:30:00+00') WHERE rn = 1), ssl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY written_at DESC, batch_id DESC NULLS LAST, hostile DESC, negative DESC, neutral DESC, positive DESC, very_positive DESC NULLS LAST) AS rn
    FROM sentiment_store WHERE written_at > TIMESTAMPTZ '2026-05-05 11:30:00+00' - INTERVAL 86400 SECOND AND written_at <= TIMESTAMPTZ '2026-05-05 11:30:00+00') WHERE rn = 1), minutes AS (
  SELECT date_trunc('minute', date) + INTERVAL 1 MINUTE AS date FROM tw
  UNION SELECT date_trunc('minute', date) + INTERVAL 1 MINUTE FROM twl
  UNION SELECT date FROM hs UNION SELECT date FROM ssl
)
SELECT m.date,
  (SELECT count(*) FROM tw WHERE date_trunc('minute', tw.date) + INTERVAL 1 MINUTE = m.date) AS tweets,
  (SELECT count(DISTINCT "user") FROM twl WHERE date_trunc('minute', twl.date) + INTERVAL 1 MINUTE = m.date) AS active_names,
  (SELECT coalesce(sum(counts), 0)::BIGINT FROM hs WHERE hs.date = m.date) AS tag_uses,
  s.hostile, s.negative, s.neutral, s.positive
FROM minutes m LEFT JOIN ssl s ON s.date = m.date
