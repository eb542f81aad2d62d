-- Every row at each account's greatest parsed creation time.
WITH r AS (SELECT "user".id AS user_id, id AS tweet_id, try_strptime(created_at, ['%a %b %d %H:%M:%S +0000 %Y', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS created_ts,
                  "user".screen_name AS screen_name, "user".name AS name, "user".location AS location,
                  "user".verified AS verified, "user".followers_count AS followers_count,
                  "user".friends_count AS friends_count FROM tweets),
     m AS (SELECT user_id, max(created_ts) AS mx FROM r WHERE user_id IS NOT NULL GROUP BY 1)
SELECT r.* FROM r JOIN m ON r.user_id = m.user_id AND r.created_ts = m.mx
