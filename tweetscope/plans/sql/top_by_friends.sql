-- Friend counts on each account's greatest created_at text, top 10.
WITH m AS (SELECT "user".id_str AS uid, max(created_at) AS mx FROM tweets
           WHERE "user".id_str IS NOT NULL AND created_at IS NOT NULL GROUP BY 1)
SELECT t."user".screen_name AS screen_name, t."user".friends_count AS friends_count
FROM tweets t JOIN m ON t."user".id_str = m.uid AND t.created_at = m.mx
ORDER BY friends_count DESC NULLS LAST, screen_name ASC NULLS FIRST LIMIT 10
