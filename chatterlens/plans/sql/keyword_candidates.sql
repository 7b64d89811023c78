-- Every hashtag in use with the tweets that contain it, and those of them without a tracked keyword.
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
), kw AS (
  SELECT DISTINCT lower(replace(regexp_replace(keyword, '^\s+|\s+$', '', 'g'), 'İ', 'i' || chr(775))) AS k
  FROM tracked_keywords
), u AS (
  SELECT id_str, text FROM (
    SELECT *, row_number() OVER (PARTITION BY id_str
      ORDER BY arrival_ts DESC, feed_partition DESC, feed_offset DESC) AS rn FROM r WHERE reason IS NULL)
  WHERE rn = 1
), t AS (
  SELECT id_str, lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS text FROM u
), w AS (
  SELECT text, count(*) AS n, NOT EXISTS (SELECT 1 FROM kw WHERE k <> '' AND contains(text, k)) AS untracked FROM t GROUP BY text
), c AS (
  SELECT DISTINCT regexp_replace(ltrim(tag, '#'), '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g') AS keyword
  FROM (SELECT unnest(string_split(replace(translate(text, ',.!?:;', ''), chr(10), ' '), ' ')) AS tag FROM t) WHERE starts_with(tag, '#')
)
SELECT keyword, coalesce(sum(n), 0)::BIGINT AS tweets, coalesce(sum(n) FILTER (untracked), 0)::BIGINT AS added
FROM c LEFT JOIN w ON contains(text, keyword) WHERE keyword <> '' GROUP BY keyword
