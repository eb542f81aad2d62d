-- Follower gain between first and last snapshot, and per day.
WITH s AS (SELECT DISTINCT user_id, fetched_at, followers_count FROM profiles WHERE followers_count IS NOT NULL),
     g AS (SELECT user_id, count(*) AS n, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
                  arg_min(followers_count, fetched_at) AS first_followers,
                  arg_max(followers_count, fetched_at) AS last_followers FROM s GROUP BY 1)
SELECT user_id, first_at, last_at, first_followers, last_followers,
       last_followers - first_followers AS gain,
       (last_followers - first_followers)
         / ((epoch_us(last_at) - epoch_us(first_at)) / 1e6 / 86400.0) AS gain_per_day
FROM g WHERE n >= 2
