-- Per country: topic tweets, those with a profile location, distinct locations.
SELECT place.country_code AS country, count(*) AS topic_count, count("user".location) AS location_count,
       count(DISTINCT "user".location) AS distinct_locations
FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')) GROUP BY 1
