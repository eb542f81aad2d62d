-- The 10 leading case-folded hashtags of every UTC hour.
WITH u AS (SELECT hour, lower(h.text) AS tag
           FROM (SELECT date_trunc('hour', try_strptime(created_at, ['%a %b %d %H:%M:%S +0000 %Y', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S'])) AS hour, unnest(entities.hashtags) AS h
                 FROM tweets)
           WHERE hour IS NOT NULL AND h.text IS NOT NULL),
     c AS (SELECT hour, tag, count(*) AS uses FROM u GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY uses DESC, tag ASC) AS tag_rank FROM c)
SELECT hour, tag, uses, CAST(tag_rank AS INTEGER) AS tag_rank FROM r WHERE tag_rank <= 10
