-- The ten hashtags of each clock hour that gained most uses over the hour before.
WITH hs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hashtag, date
      ORDER BY written_at DESC, batch_id DESC NULLS LAST, counts DESC) AS rn
    FROM hashtag_store) WHERE rn = 1
), h AS (
  SELECT date_trunc('hour', date::TIMESTAMP - INTERVAL 1 MICROSECOND) AS hour, hashtag, sum(counts)::BIGINT AS uses
  FROM hs GROUP BY ALL
), g AS (
  SELECT h.hour, h.hashtag, h.uses, coalesce(b.uses, 0) AS previous, h.uses - coalesce(b.uses, 0) AS gain
  FROM h LEFT JOIN h b ON b.hashtag = h.hashtag AND b.hour = h.hour - INTERVAL 1 HOUR
  WHERE h.hour > (SELECT min(hour) FROM h)
)
SELECT hour, rank::INTEGER AS rank, hashtag, uses, previous, gain FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY gain DESC, hashtag) AS rank FROM g WHERE gain > 0)
WHERE rank <= 10
