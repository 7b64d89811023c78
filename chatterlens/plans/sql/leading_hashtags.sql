-- The ten most used hashtags of each time range, summed over single minutes.
WITH rows AS (
  SELECT hashtag, date, counts FROM (
    SELECT *, row_number() OVER (PARTITION BY hashtag, date ORDER BY written_at DESC, batch_id DESC NULLS LAST, counts DESC) AS rn
    FROM hashtag_store) WHERE rn = 1
), ranges(range_start, range_end) AS (
  VALUES (TIMESTAMPTZ '2026-05-04 00:00:00+00', TIMESTAMPTZ '2026-05-05 12:00:00+00'),
         (TIMESTAMPTZ '2026-05-04 07:17:00+00', TIMESTAMPTZ '2026-05-05 03:42:00+00'),
         (TIMESTAMPTZ '2026-05-05 10:30:00+00', TIMESTAMPTZ '2026-05-05 11:30:00+00')
), summed AS (
  SELECT range_start, range_end, hashtag, sum(counts)::BIGINT AS uses
  FROM ranges JOIN rows ON date > range_start AND date <= range_end GROUP BY ALL
)
SELECT range_start, range_end, rank::INT AS rank, hashtag, uses FROM (
  SELECT *, row_number() OVER (PARTITION BY range_start, range_end ORDER BY uses DESC, hashtag) AS rank FROM summed)
WHERE rank <= 10
