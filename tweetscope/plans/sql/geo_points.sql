-- Longitude and latitude of topic tweets with coordinates.
SELECT coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat
FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')) AND coordinates.coordinates IS NOT NULL
