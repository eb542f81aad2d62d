-- Distinct non-null retweet counts per display name, top 10.
SELECT "user".name AS user_name, count(DISTINCT retweet_count) AS level_count
FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')) AND "user".name IS NOT NULL
GROUP BY 1 ORDER BY level_count DESC, user_name ASC NULLS FIRST LIMIT 10
