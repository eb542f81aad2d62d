-- Archive rows whose id no delete notice of the feed names.
WITH v AS (SELECT CASE WHEN json_valid(line) THEN line END AS j FROM feed_lines),
     d AS (SELECT DISTINCT TRY_CAST(json_extract_string(j, '$.delete.status.id') AS BIGINT) AS id
           FROM v WHERE json_type(j) = 'OBJECT' AND list_contains(json_keys(j), 'delete'))
SELECT id AS tweet_id, "user".id AS user_id, created_at FROM tweets
WHERE id NOT IN (SELECT id FROM d WHERE id IS NOT NULL)
