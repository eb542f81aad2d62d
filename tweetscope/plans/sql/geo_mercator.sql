-- Mercator projection on the unit sphere of points within 80 degrees latitude.
SELECT lon, lat, radians(lon) AS x, asinh(tan(radians(lat))) AS y
FROM (SELECT coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat
       FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')) AND coordinates.coordinates IS NOT NULL) WHERE lon IS NOT NULL AND lat IS NOT NULL AND lat BETWEEN -80 AND 80
