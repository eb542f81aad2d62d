-- US topic tweets per raw profile location, top 12 with shares of the kept rows.
WITH c AS (SELECT "user".location AS location, count(*) AS tweet_count
           FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')) AND place.country_code = 'US' AND "user".location IS NOT NULL
           GROUP BY 1 ORDER BY tweet_count DESC, location ASC NULLS FIRST LIMIT 12),
     s AS (SELECT sum(tweet_count)::BIGINT AS t FROM c)
SELECT location, tweet_count, (((2000 * tweet_count + t) // (2 * t))::DOUBLE / 10) AS share_pct
FROM c, s ORDER BY tweet_count DESC, location ASC NULLS FIRST
