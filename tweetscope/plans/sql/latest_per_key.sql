-- Every tweet at its account's greatest created_at text.
WITH r AS (SELECT "user".id_str AS user_id, id AS tweet_id, created_at FROM tweets
           WHERE "user".id_str IS NOT NULL AND created_at IS NOT NULL),
     m AS (SELECT user_id, max(created_at) AS mx FROM r GROUP BY 1)
SELECT r.user_id, r.tweet_id, r.created_at FROM r JOIN m ON r.user_id = m.user_id AND r.created_at = m.mx
