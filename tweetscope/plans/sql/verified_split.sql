-- Topic tweets by verification status, shares of all topic tweets.
WITH c AS (SELECT CASE WHEN "user".verified THEN 'VERIFIED ACCOUNT' WHEN NOT "user".verified THEN 'NON-VERIFIED ACCOUNT' END AS status, count(*) AS tweet_count FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')) GROUP BY 1),
     s AS (SELECT sum(tweet_count)::BIGINT AS t FROM c)
SELECT status, tweet_count, (((2000 * tweet_count + t) // (2 * t))::DOUBLE / 10) AS share_pct
FROM c, s ORDER BY status ASC NULLS FIRST
