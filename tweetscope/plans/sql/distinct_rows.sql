-- Distinct (country code, language) pairs.
SELECT DISTINCT place.country_code AS country, lang FROM tweets
