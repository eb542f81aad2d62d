-- Accounts mentioned most often, top 10.
SELECT m.id AS user_id, max(m.screen_name) AS screen_name, count(*) AS mentions,
       count(DISTINCT mentioner) AS mentioners
FROM (SELECT "user".id AS mentioner, unnest(entities.user_mentions) AS m FROM tweets)
WHERE m.id IS NOT NULL GROUP BY 1 ORDER BY mentions DESC, user_id ASC LIMIT 10
