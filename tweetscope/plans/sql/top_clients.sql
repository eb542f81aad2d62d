-- Tweets per raw source anchor with the client name, top 10.
SELECT source, CASE WHEN regexp_extract(source, '(?s)^[^>]*>(.*?)</a>', 1) = '' THEN source ELSE regexp_extract(source, '(?s)^[^>]*>(.*?)</a>', 1) END AS client, tweet_count
FROM (SELECT source, count(*) AS tweet_count FROM tweets WHERE source IS NOT NULL
      GROUP BY 1 ORDER BY tweet_count DESC, source ASC NULLS FIRST LIMIT 10)
ORDER BY tweet_count DESC, source ASC NULLS FIRST
