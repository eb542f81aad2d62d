-- Languages sorted by tweets, busiest first.
SELECT lang, count(*) AS tweet_count FROM tweets GROUP BY 1 ORDER BY tweet_count DESC, lang ASC NULLS FIRST
