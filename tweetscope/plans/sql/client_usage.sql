-- Tweets, accounts and distinct anchors per client app name.
SELECT CASE WHEN regexp_extract(source, '(?s)^[^>]*>(.*?)</a>', 1) = '' THEN source ELSE regexp_extract(source, '(?s)^[^>]*>(.*?)</a>', 1) END AS client, count(*) AS tweet_count, count(DISTINCT "user".id) AS user_count,
       count(DISTINCT source) AS anchors
FROM tweets WHERE source IS NOT NULL GROUP BY 1
