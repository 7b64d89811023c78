-- Live keys of every stored table at each clock hour, and how they differ from the hour before.
WITH written AS (
  SELECT written_at FROM tweet_store UNION ALL SELECT written_at FROM hashtag_store UNION ALL SELECT written_at FROM sentiment_store
), hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(written_at)), max(written_at) + INTERVAL 26 HOUR, INTERVAL 1 HOUR)) AS t FROM written
), tweets AS (
  SELECT 'tweets' AS table_name, t, (id, date) AS k, {'user': "user", 'content': content}::VARCHAR AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY t, (id, date) ORDER BY written_at DESC NULLS LAST, batch_id DESC NULLS LAST, "user" DESC NULLS LAST, content DESC NULLS LAST) AS rn
        FROM hours JOIN tweet_store ON written_at <= t)
  WHERE rn = 1
), hashtags AS (
  SELECT 'hashtags' AS table_name, t, (hashtag, date) AS k, {'counts': counts}::VARCHAR AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY t, (hashtag, date) ORDER BY written_at DESC NULLS LAST, batch_id DESC NULLS LAST, counts DESC NULLS LAST) AS rn
        FROM hours JOIN hashtag_store ON written_at <= t)
  WHERE rn = 1 AND written_at > t - INTERVAL 86400 SECONDS
), sentiments AS (
  SELECT 'sentiments' AS table_name, t, date AS k, {'hostile': hostile, 'negative': negative, 'neutral': neutral, 'positive': positive, 'very_positive': very_positive}::VARCHAR AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY t, date ORDER BY written_at DESC NULLS LAST, batch_id DESC NULLS LAST, hostile DESC NULLS LAST, negative DESC NULLS LAST, neutral DESC NULLS LAST, positive DESC NULLS LAST, very_positive DESC NULLS LAST) AS rn
        FROM hours JOIN sentiment_store ON written_at <= t)
  WHERE rn = 1 AND written_at > t - INTERVAL 86400 SECONDS
), states AS (
  SELECT table_name, t, k::VARCHAR AS k, v FROM tweets UNION ALL SELECT table_name, t, k::VARCHAR, v FROM hashtags
  UNION ALL SELECT table_name, t, k::VARCHAR, v FROM sentiments
), compared AS (
  SELECT coalesce(n.table_name, o.table_name) AS table_name, coalesce(n.t, o.t + INTERVAL 1 HOUR) AS snapshot,
         n.k IS NOT NULL AS here, o.k IS NOT NULL AS before, n.v IS DISTINCT FROM o.v AS differs
  FROM states n FULL JOIN states o ON n.table_name = o.table_name AND n.k = o.k AND n.t = o.t + INTERVAL 1 HOUR
)
SELECT table_name, snapshot, count(*) FILTER (here) AS live, count(*) FILTER (here AND NOT before) AS added,
       count(*) FILTER (here AND before AND differs) AS changed, count(*) FILTER (before AND NOT here) AS removed
FROM compared WHERE snapshot <= (SELECT max(t) FROM hours) GROUP BY ALL HAVING added + changed + removed > 0
