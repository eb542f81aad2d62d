-- Country of every topic tweet by its place tag, the smallest place around its point, or its author's profile.
WITH known AS (SELECT *, (bbox[3] - bbox[1]) * (bbox[4] - bbox[2]) AS area FROM places WHERE country_code <> ''),
     names AS (SELECT lower(trim(name)) AS name, min(country_code) AS country_code
               FROM (SELECT country AS name, country_code FROM known
                     UNION ALL SELECT country_code, country_code FROM known)
               GROUP BY 1 HAVING count(DISTINCT country_code) = 1),
     topic AS (SELECT id, nullif(place.country_code, '') AS tagged, coordinates.coordinates AS point,
                      lower(regexp_replace(string_split("user".location, ',')[-1], '^\s+|\s+$', '', 'g')) AS name,
                      row_number() OVER () AS n
               FROM tweets WHERE contains(text, 'Corona') OR contains(text, 'corona')),
     pointed AS (SELECT n, arg_min(k.country_code, (k.area, k.place_id)) AS country_code
                 FROM topic JOIN known k ON point[1] BETWEEN bbox[1] AND bbox[3] AND point[2] BETWEEN bbox[2] AND bbox[4]
                 GROUP BY n)
SELECT t.id AS tweet_id, coalesce(t.tagged, p.country_code, names.country_code) AS country,
       CASE WHEN t.tagged IS NOT NULL THEN 'place' WHEN p.country_code IS NOT NULL THEN 'point'
            WHEN names.country_code IS NOT NULL THEN 'profile' END AS found_by
FROM topic t LEFT JOIN pointed p ON p.n = t.n LEFT JOIN names ON names.name = t.name
