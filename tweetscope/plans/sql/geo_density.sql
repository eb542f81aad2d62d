-- Complete topic points per one-degree grid cell.
SELECT CAST(floor(lon / 1.0) AS BIGINT) AS cell_x, CAST(floor(lat / 1.0) AS BIGINT) AS cell_y,
       count(*) AS tweet_count
FROM (SELECT coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat
       FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')) AND coordinates.coordinates IS NOT NULL) WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY 1, 2
