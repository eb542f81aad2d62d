-- The 20 places with the most topic tweets, named from the place table.
WITH c AS (SELECT place.id AS place_id, count(*) AS tweet_count FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona'))
           GROUP BY 1 ORDER BY tweet_count DESC, place_id ASC NULLS FIRST LIMIT 20)
SELECT c.place_id, p.full_name, p.place_type, p.country_code, c.tweet_count
FROM c LEFT JOIN places p ON c.place_id = p.place_id
ORDER BY tweet_count DESC, place_id ASC NULLS FIRST
