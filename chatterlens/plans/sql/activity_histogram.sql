-- Live activity rows per clock-hour bin over the day before as_of, empty bins kept.
WITH twl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date
      ORDER BY written_at DESC, batch_id DESC NULLS LAST, "user" DESC, content DESC) AS rn
    FROM tweet_store WHERE written_at > TIMESTAMPTZ '2026-05-05 11:30:00+00' - INTERVAL 86400 SECOND AND written_at <= TIMESTAMPTZ '2026-05-05 11:30:00+00') WHERE rn = 1), b AS (
  SELECT (TIMESTAMPTZ '2026-05-05 11:30:00+00')::TIMESTAMP AS hi, (TIMESTAMPTZ '2026-05-05 11:30:00+00')::TIMESTAMP - INTERVAL 24 HOUR AS lo
), e AS (
  SELECT unnest([lo] || generate_series(date_trunc('hour', lo) + INTERVAL 1 HOUR, hi, INTERVAL 1 HOUR) || [hi]) AS edge FROM b
), bins AS (
  SELECT x0, x1 FROM (SELECT edge AS x0, lead(edge) OVER (ORDER BY edge) AS x1 FROM e) WHERE x1 IS NOT NULL
), pts AS (
  SELECT date::TIMESTAMP AS d FROM twl, b WHERE date::TIMESTAMP BETWEEN lo AND hi
)
SELECT x0, x1, (SELECT count(*) FROM pts, b WHERE d >= x0 AND (d < x1 OR (d = hi AND x0 = (SELECT max(x0) FROM bins)))) AS length
FROM bins
