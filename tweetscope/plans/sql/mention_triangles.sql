-- Links, triangles and clustering of every account in the undirected mention graph.
WITH m AS (SELECT "user".id AS src, unnest(entities.user_mentions).id AS dst FROM tweets),
     nodes AS (SELECT src AS id FROM m WHERE src IS NOT NULL
               UNION SELECT dst FROM m WHERE dst IS NOT NULL
               UNION SELECT "user".id FROM tweets WHERE "user".id IS NOT NULL),
     e AS (SELECT src AS a, dst AS b FROM m WHERE src <> dst
           UNION SELECT dst, src FROM m WHERE src <> dst),
     d AS (SELECT a AS id, count(*) AS links FROM e GROUP BY a),
     t AS (SELECT x.a AS id, count(*) AS triangles
           FROM e x JOIN e y ON x.a = y.a AND x.b < y.b JOIN e z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT id AS user_id, coalesce(links, 0) AS links, coalesce(triangles, 0) AS triangles,
       CASE WHEN links > 1 THEN coalesce(triangles, 0) / (links * (links - 1) / 2) END AS clustering
FROM nodes LEFT JOIN d USING (id) LEFT JOIN t USING (id)
