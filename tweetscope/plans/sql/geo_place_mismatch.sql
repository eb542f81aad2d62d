-- Geotagged tweets whose point lies outside the tagged place's box.
WITH t AS (SELECT id AS tweet_id, place.id AS place_id, coordinates.coordinates[1] AS lon,
                  coordinates.coordinates[2] AS lat FROM tweets),
     j AS (SELECT t.*, p.bbox[1] AS w, p.bbox[2] AS s, p.bbox[3] AS e, p.bbox[4] AS n
           FROM t JOIN places p ON t.place_id = p.place_id
           WHERE lon IS NOT NULL AND lat IS NOT NULL)
SELECT tweet_id, place_id, lon, lat,
       (w <= lat AND lat <= e AND s <= lon AND lon <= n) AS swapped
FROM j WHERE NOT (w <= lon AND lon <= e AND s <= lat AND lat <= n)
