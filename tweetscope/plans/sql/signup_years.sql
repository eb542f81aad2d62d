-- Tweets per sign-up year text, the 10 greatest years.
SELECT substr("user".created_at, 27, 4) AS year, count(*) AS tweet_count
FROM tweets WHERE text IS NOT NULL AND "user".created_at IS NOT NULL
GROUP BY 1 ORDER BY year DESC LIMIT 10
