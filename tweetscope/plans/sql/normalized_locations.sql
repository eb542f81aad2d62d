-- US topic tweets per normalised profile location (whitespace collapsed, trimmed, lower case), top 12.
WITH r AS (SELECT lower(trim(regexp_replace("user".location, '[ \t\r\n]+', ' ', 'g'), ' ')) AS location
           FROM tweets
           WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona'))
             AND place.country_code = 'US'),
     c AS (SELECT location, count(*) AS tweet_count FROM r WHERE location IS NOT NULL AND location <> ''
           GROUP BY 1 ORDER BY tweet_count DESC, location ASC NULLS FIRST LIMIT 12),
     s AS (SELECT sum(tweet_count)::BIGINT AS t FROM c)
SELECT location, tweet_count, (((2000 * tweet_count + t) // (2 * t))::DOUBLE / 10) AS share_pct
FROM c, s ORDER BY tweet_count DESC, location ASC NULLS FIRST
