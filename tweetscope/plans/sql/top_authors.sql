-- Display names with the most topic tweets, top 10.
SELECT "user".name AS user_name, count(*) AS tweet_count
FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')) AND "user".name IS NOT NULL
GROUP BY 1 ORDER BY tweet_count DESC, user_name ASC NULLS FIRST LIMIT 10
