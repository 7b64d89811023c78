-- Font sizes of the terms of the live hashtag rows.
WITH hs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hashtag, date
      ORDER BY written_at DESC, batch_id DESC NULLS LAST, counts DESC) AS rn
    FROM hashtag_store WHERE written_at > TIMESTAMPTZ '2026-05-05 11:30:00+00' - INTERVAL 86400 SECOND AND written_at <= TIMESTAMPTZ '2026-05-05 11:30:00+00') WHERE rn = 1), pieces AS (
  SELECT hashtag, lower(p) AS term FROM (SELECT hashtag, unnest(regexp_split_to_array(hashtag, '[ ''()*":;\[\]|{},.!?-]+')) AS p FROM hs)
), terms AS (
  SELECT hashtag, term FROM pieces
  WHERE length(term) > 1 AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE contains(s.word, pieces.term))
), f AS (SELECT term AS word, count(*) AS n FROM terms GROUP BY 1)
SELECT word, n, 10 + 90 * n / max(n) OVER () AS size, floor(10 + 90 * n / max(n) OVER ())::INTEGER AS font_px FROM f
