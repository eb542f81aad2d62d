-- The 5 leading case-folded hashtags of each tagged country.
WITH u AS (SELECT country, lower(h.text) AS tag
           FROM (SELECT place.country_code AS country, unnest(entities.hashtags) AS h
                 FROM tweets WHERE place.country_code IS NOT NULL)
           WHERE h.text IS NOT NULL),
     c AS (SELECT country, tag, count(*) AS uses FROM u GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY uses DESC, tag ASC) AS tag_rank FROM c)
SELECT country, tag, uses, CAST(tag_rank AS INTEGER) AS tag_rank FROM r WHERE tag_rank <= 5
