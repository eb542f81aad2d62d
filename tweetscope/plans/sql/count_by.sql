-- Tweets per language, null included.
SELECT lang, count(*) AS tweet_count FROM tweets GROUP BY 1
