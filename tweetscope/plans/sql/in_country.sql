-- US topic tweets with their text and profile location.
SELECT id AS tweet_id, text, "user".location AS location FROM tweets
WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')) AND place.country_code = 'US'
