-- Distinct (display name, own retweet count) pairs of topic tweets.
SELECT DISTINCT "user".name AS user_name, retweet_count
FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')) AND "user".name IS NOT NULL
ORDER BY retweet_count DESC NULLS LAST, user_name ASC NULLS FIRST
