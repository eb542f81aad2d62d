-- Retweeter handles with the reposted tweet's retweet count, top 10.
SELECT "user".screen_name AS screen_name, retweeted_status.retweet_count AS retweet_count
FROM tweets WHERE "user".name IS NOT NULL
ORDER BY retweet_count DESC NULLS LAST, screen_name ASC NULLS FIRST LIMIT 10
