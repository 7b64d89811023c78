-- Each stored minute's counts stacked outward from zero for a diverging chart.
WITH ssa AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY written_at DESC, batch_id DESC NULLS LAST, hostile DESC, negative DESC, neutral DESC, positive DESC, very_positive DESC NULLS LAST) AS rn
    FROM sentiment_store) WHERE rn = 1), st AS (
  SELECT date, 'hostile' AS class, CASE WHEN hostile = 0 THEN 0 ELSE -hostile END::DOUBLE AS y0, 0::DOUBLE AS y1 FROM ssa
  UNION ALL SELECT date, 'negative', CASE WHEN negative = 0 THEN 0 ELSE -hostile - negative END::DOUBLE,
                   CASE WHEN negative = 0 THEN 0 ELSE -hostile END::DOUBLE FROM ssa
  UNION ALL SELECT date, 'neutral', 0::DOUBLE, neutral::DOUBLE FROM ssa
  UNION ALL SELECT date, 'positive', neutral::DOUBLE, (neutral + positive)::DOUBLE FROM ssa)
SELECT date, class, y0, y1 FROM st
