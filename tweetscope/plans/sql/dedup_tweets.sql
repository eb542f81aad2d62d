-- One row per tweet id: copies, distinct whole-row versions and greatest counts.
SELECT id AS tweet_id, count(*) AS copies, count(DISTINCT t) AS versions,
       max(retweet_count) AS retweet_count, max(favorite_count) AS favorite_count,
       max("user".followers_count) AS followers_count, max("user".friends_count) AS friends_count
FROM tweets t GROUP BY 1
