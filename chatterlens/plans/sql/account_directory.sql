-- One row per account with its newest profile, distinct tweets and their first and last date.
WITH p AS (
  SELECT feed_partition, feed_offset, arrival_ts, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM tweet_feed
), f AS (
  SELECT *,
    CASE WHEN json_type(j, '$.id_str') = 'VARCHAR' THEN j->>'$.id_str' END AS id_str,
    CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' THEN j->>'$.created_at' END AS created_at,
    CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j->>'$.text' END AS text,
    json_type(j, '$.user') AS user_type,
    coalesce(json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
      AND coalesce(json_type(j, '$.user.followers_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
      AND coalesce(json_type(j, '$.user.name') = 'VARCHAR', false)
      AND coalesce(json_type(j, '$.user.screen_name') = 'VARCHAR', false)
      AND coalesce(json_type(j, '$.user.lang') = 'VARCHAR', false) AS user_ok,
    j->>'$.user.name' AS name
  FROM p
), d AS (
  SELECT *,
    CASE WHEN regexp_full_match(created_at,
      '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
      THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') END AS date
  FROM f
), r AS (
  SELECT *,
    CASE WHEN j IS NULL THEN 'malformed json'
         WHEN id_str IS NULL OR created_at IS NULL OR text IS NULL THEN 'malformed tweet'
         WHEN date IS NULL THEN 'malformed date'
         WHEN user_type IS NULL THEN 'malformed user field'
         WHEN user_type <> 'OBJECT' THEN 'malformed tweet'
         WHEN NOT user_ok THEN 'malformed user' END AS reason
  FROM d
), a AS (
  SELECT (j->>'$.user.id')::BIGINT AS user_id, name, j->>'$.user.screen_name' AS screen_name, j->>'$.user.lang' AS lang,
         (j->>'$.user.followers_count')::BIGINT AS followers, id_str, date::TIMESTAMP AS date,
         row_number() OVER (PARTITION BY (j->>'$.user.id')::BIGINT
                            ORDER BY date DESC, arrival_ts DESC, feed_partition DESC, feed_offset DESC) AS rn
  FROM r WHERE reason IS NULL
)
SELECT user_id, max(name) FILTER (rn = 1) AS name, max(screen_name) FILTER (rn = 1) AS screen_name,
       max(lang) FILTER (rn = 1) AS lang, max(followers) FILTER (rn = 1) AS followers,
       count(DISTINCT id_str) AS tweets, min(date) AS first_tweet, max(date) AS last_tweet
FROM a GROUP BY user_id
