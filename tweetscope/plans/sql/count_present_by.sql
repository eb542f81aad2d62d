-- Tweets with a profile location per tagged country (null country included).
SELECT place.country_code AS country, count("user".location) AS location_count FROM tweets GROUP BY 1
