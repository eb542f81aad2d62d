-- Tweets per (country code, language) pair, nulls included.
SELECT place.country_code AS country, lang, count(*) AS tweet_count FROM tweets GROUP BY 1, 2
