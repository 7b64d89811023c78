-- The ten newest live minutes stacked, with the chart's extent on every row.
WITH ssl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY written_at DESC, batch_id DESC NULLS LAST, hostile DESC, negative DESC, neutral DESC, positive DESC, very_positive DESC NULLS LAST) AS rn
    FROM sentiment_store WHERE written_at > TIMESTAMPTZ '2026-05-05 11:30:00+00' - INTERVAL 86400 SECOND AND written_at <= TIMESTAMPTZ '2026-05-05 11:30:00+00') WHERE rn = 1), tl AS (SELECT * FROM ssl ORDER BY date DESC LIMIT 10), st AS (
  SELECT date, 'hostile' AS class, CASE WHEN hostile = 0 THEN 0 ELSE -hostile END::DOUBLE AS y0, 0::DOUBLE AS y1 FROM tl
  UNION ALL SELECT date, 'negative', CASE WHEN negative = 0 THEN 0 ELSE -hostile - negative END::DOUBLE,
                   CASE WHEN negative = 0 THEN 0 ELSE -hostile END::DOUBLE FROM tl
  UNION ALL SELECT date, 'neutral', 0::DOUBLE, neutral::DOUBLE FROM tl
  UNION ALL SELECT date, 'positive', neutral::DOUBLE, (neutral + positive)::DOUBLE FROM tl)
SELECT date, class, y0, y1, min(y0) OVER () AS low, max(y1) OVER () AS high FROM st
