-- Clusters of case-folded hashtags ever used in the same tweet row, labelled by their least tag.
WITH RECURSIVE rows AS (SELECT list_distinct([lower(h.text) FOR h IN entities.hashtags IF h.text IS NOT NULL]) AS tags
                        FROM tweets),
     nodes AS (SELECT DISTINCT unnest(tags) AS id FROM rows),
     star AS (SELECT list_min(tags) AS a, unnest(tags) AS b FROM rows WHERE len(tags) > 0),
     e AS (SELECT a, b FROM star WHERE a <> b UNION SELECT b, a FROM star WHERE a <> b),
     reach(node, other) AS (SELECT id, id FROM nodes
                            UNION SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other),
     c AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS tag, component, count(*) OVER (PARTITION BY component) AS size FROM c
