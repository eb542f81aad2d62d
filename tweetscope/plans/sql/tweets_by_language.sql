-- All tweets per language, top 5 with shares of the kept rows.
WITH c AS (SELECT lang, count(*) AS tweet_count FROM tweets WHERE lang IS NOT NULL
           GROUP BY 1 ORDER BY tweet_count DESC, lang ASC NULLS FIRST LIMIT 5),
     s AS (SELECT sum(tweet_count)::BIGINT AS t FROM c)
SELECT lang, tweet_count, (((2000 * tweet_count + t) // (2 * t))::DOUBLE / 10) AS share_pct
FROM c, s ORDER BY tweet_count DESC, lang ASC NULLS FIRST
