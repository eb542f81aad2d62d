-- Every language's share of all tweets.
WITH c AS (SELECT lang, count(*) AS tweet_count FROM tweets GROUP BY 1),
     s AS (SELECT sum(tweet_count)::BIGINT AS t FROM c)
SELECT lang, tweet_count, (((2000 * tweet_count + t) // (2 * t))::DOUBLE / 10) AS share_pct FROM c, s
