-- Stored sentiment minutes with every minute present, missing ones as zeros.
WITH ssa AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY written_at DESC, batch_id DESC NULLS LAST, hostile DESC, negative DESC, neutral DESC, positive DESC, very_positive DESC NULLS LAST) AS rn
    FROM sentiment_store) WHERE rn = 1), g AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 MINUTE)) AS date FROM ssa)
SELECT g.date,
       CASE WHEN s.date IS NULL THEN 0 ELSE s.hostile END AS hostile,
       CASE WHEN s.date IS NULL THEN 0 ELSE s.negative END AS negative,
       CASE WHEN s.date IS NULL THEN 0 ELSE s.neutral END AS neutral,
       CASE WHEN s.date IS NULL THEN 0 ELSE s.positive END AS positive,
       CASE WHEN s.date IS NULL THEN 0 ELSE s.very_positive END AS very_positive,
       s.date IS NULL AS filled
FROM g LEFT JOIN ssa s ON s.date = g.date
