-- Most used hashtags (exact text), top 9 with shares of the kept uses.
WITH u AS (SELECT h.text AS hashtag FROM (SELECT unnest(entities.hashtags) AS h FROM tweets)),
     c AS (SELECT hashtag, count(*) AS use_count FROM u WHERE hashtag IS NOT NULL
           GROUP BY 1 ORDER BY use_count DESC, hashtag ASC NULLS FIRST LIMIT 9),
     s AS (SELECT sum(use_count)::BIGINT AS t FROM c)
SELECT hashtag, use_count, (((2000 * use_count + t) // (2 * t))::DOUBLE / 10) AS share_pct
FROM c, s ORDER BY use_count DESC, hashtag ASC NULLS FIRST
