-- The tweet sample packed as aligned arrays and JSON.
WITH tw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date
      ORDER BY written_at DESC, batch_id DESC NULLS LAST, "user" DESC, content DESC) AS rn
    FROM tweet_store) WHERE rn = 1), s AS (SELECT date, content FROM tw ORDER BY date DESC, id LIMIT 100),
a AS (SELECT CAST(count(*) AS INTEGER) AS length,
             coalesce(list(strftime(date, '%a %b %d %H:%M:%S UTC %Y') ORDER BY date DESC), []) AS date_list,
             coalesce(list(content ORDER BY date DESC), []) AS content_list FROM s)
SELECT length, date_list AS date, content_list AS content,
       json_object('length', length, 'date', date_list, 'content', content_list)::VARCHAR AS json FROM a
