-- Day partitions of the hashtag log and whether every row in them has expired.
SELECT CAST(date AS DATE) AS day, count(*) AS rows, max(written_at) AS newest_written_at,
       max(written_at) <= TIMESTAMPTZ '2026-05-05 11:30:00+00' - INTERVAL 86400 SECOND AS droppable
FROM hashtag_store GROUP BY 1
