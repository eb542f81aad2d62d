-- Per language: tweets, retweets, replies and the retweet percentage.
SELECT lang, tweets, retweets, replies, (((2000 * retweets + tweets) // (2 * tweets))::DOUBLE / 10) AS retweet_pct
FROM (SELECT lang, count(*) AS tweets, count(retweeted_status) AS retweets,
             count(in_reply_to_status_id) AS replies FROM tweets GROUP BY 1)
