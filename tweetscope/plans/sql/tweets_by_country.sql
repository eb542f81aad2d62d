-- Topic tweets per country code, the 15 busiest.
SELECT place.country_code AS country, count(*) AS tweet_count
FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona'))
GROUP BY 1 ORDER BY tweet_count DESC, country ASC NULLS FIRST LIMIT 15
