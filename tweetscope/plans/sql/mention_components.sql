-- Connected components of the undirected mention graph, labelled by their least account id.
WITH RECURSIVE m AS (SELECT "user".id AS src, unnest(entities.user_mentions).id AS dst FROM tweets),
     nodes AS (SELECT src AS id FROM m WHERE src IS NOT NULL
               UNION SELECT dst FROM m WHERE dst IS NOT NULL
               UNION SELECT "user".id FROM tweets WHERE "user".id IS NOT NULL),
     e AS (SELECT src AS a, dst AS b FROM m WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
           UNION SELECT dst, src FROM m WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
     reach(node, other) AS (SELECT id, id FROM nodes
                            UNION SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other),
     c AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS user_id, component AS component_id, count(*) OVER (PARTITION BY component) AS size FROM c
