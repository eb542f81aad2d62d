-- Every tweet with the author's snapshot current at its creation time.
WITH t AS (SELECT id AS tweet_id, "user".id AS user_id, try_strptime(created_at, ['%a %b %d %H:%M:%S +0000 %Y', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS created_ts FROM tweets),
     p AS (SELECT DISTINCT user_id, fetched_at, followers_count, verified FROM
             (SELECT DISTINCT * FROM profiles) WHERE fetched_at IS NOT NULL)
SELECT t.tweet_id, t.user_id, t.created_ts, p.fetched_at, p.followers_count, p.verified
FROM t ASOF LEFT JOIN p ON t.user_id = p.user_id AND t.created_ts >= p.fetched_at
