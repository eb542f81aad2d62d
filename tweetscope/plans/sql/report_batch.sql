-- Rows of each of the ten chart reports, as the report batch writes them.
SELECT 'tweets_by_country' AS report, count(*) AS row_count FROM (
SELECT place.country_code AS country, count(*) AS tweet_count
FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona'))
GROUP BY 1 ORDER BY tweet_count DESC, country ASC NULLS FIRST LIMIT 15
)
UNION ALL
SELECT 'tweets_by_location' AS report, count(*) AS row_count FROM (
WITH c AS (SELECT "user".location AS location, count(*) AS tweet_count
           FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')) AND place.country_code = 'US' AND "user".location IS NOT NULL
           GROUP BY 1 ORDER BY tweet_count DESC, location ASC NULLS FIRST LIMIT 12),
     s AS (SELECT sum(tweet_count)::BIGINT AS t FROM c)
SELECT location, tweet_count, (((2000 * tweet_count + t) // (2 * t))::DOUBLE / 10) AS share_pct
FROM c, s ORDER BY tweet_count DESC, location ASC NULLS FIRST
)
UNION ALL
SELECT 'tweets_by_language' AS report, count(*) AS row_count FROM (
WITH c AS (SELECT lang, count(*) AS tweet_count FROM tweets WHERE lang IS NOT NULL
           GROUP BY 1 ORDER BY tweet_count DESC, lang ASC NULLS FIRST LIMIT 5),
     s AS (SELECT sum(tweet_count)::BIGINT AS t FROM c)
SELECT lang, tweet_count, (((2000 * tweet_count + t) // (2 * t))::DOUBLE / 10) AS share_pct
FROM c, s ORDER BY tweet_count DESC, lang ASC NULLS FIRST
)
UNION ALL
SELECT 'tweets_by_minute' AS report, count(*) AS row_count FROM (
SELECT minute, CASE WHEN regexp_full_match(minute, '[0-9]{2}:[0-9]{2}') THEN CAST(substr(minute, 1, 2) AS INTEGER) + CAST(substr(minute, 4, 2) AS INTEGER) / 60.0::DOUBLE END AS hour, tweet_count
FROM (SELECT substr(created_at, 12, 5) AS minute, count(*) AS tweet_count
      FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')) GROUP BY 1)
ORDER BY minute ASC NULLS FIRST
)
UNION ALL
SELECT 'verified_split' AS report, count(*) AS row_count FROM (
WITH c AS (SELECT CASE WHEN "user".verified THEN 'VERIFIED ACCOUNT' WHEN NOT "user".verified THEN 'NON-VERIFIED ACCOUNT' END AS status, count(*) AS tweet_count FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')) GROUP BY 1),
     s AS (SELECT sum(tweet_count)::BIGINT AS t FROM c)
SELECT status, tweet_count, (((2000 * tweet_count + t) // (2 * t))::DOUBLE / 10) AS share_pct
FROM c, s ORDER BY status ASC NULLS FIRST
)
UNION ALL
SELECT 'top_retweets' AS report, count(*) AS row_count FROM (
SELECT "user".screen_name AS screen_name, retweeted_status.retweet_count AS retweet_count
FROM tweets WHERE "user".name IS NOT NULL
ORDER BY retweet_count DESC NULLS LAST, screen_name ASC NULLS FIRST LIMIT 10
)
UNION ALL
SELECT 'top_authors' AS report, count(*) AS row_count FROM (
SELECT "user".name AS user_name, count(*) AS tweet_count
FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')) AND "user".name IS NOT NULL
GROUP BY 1 ORDER BY tweet_count DESC, user_name ASC NULLS FIRST LIMIT 10
)
UNION ALL
SELECT 'top_hashtags' AS report, count(*) AS row_count FROM (
WITH u AS (SELECT h.text AS hashtag FROM (SELECT unnest(entities.hashtags) AS h FROM tweets)),
     c AS (SELECT hashtag, count(*) AS use_count FROM u WHERE hashtag IS NOT NULL
           GROUP BY 1 ORDER BY use_count DESC, hashtag ASC NULLS FIRST LIMIT 9),
     s AS (SELECT sum(use_count)::BIGINT AS t FROM c)
SELECT hashtag, use_count, (((2000 * use_count + t) // (2 * t))::DOUBLE / 10) AS share_pct
FROM c, s ORDER BY use_count DESC, hashtag ASC NULLS FIRST
)
UNION ALL
SELECT 'signup_years' AS report, count(*) AS row_count FROM (
SELECT substr("user".created_at, 27, 4) AS year, count(*) AS tweet_count
FROM tweets WHERE text IS NOT NULL AND "user".created_at IS NOT NULL
GROUP BY 1 ORDER BY year DESC LIMIT 10
)
UNION ALL
SELECT 'top_by_friends' AS report, count(*) AS row_count FROM (
WITH m AS (SELECT "user".id_str AS uid, max(created_at) AS mx FROM tweets
           WHERE "user".id_str IS NOT NULL AND created_at IS NOT NULL GROUP BY 1)
SELECT t."user".screen_name AS screen_name, t."user".friends_count AS friends_count
FROM tweets t JOIN m ON t."user".id_str = m.uid AND t.created_at = m.mx
ORDER BY friends_count DESC NULLS LAST, screen_name ASC NULLS FIRST LIMIT 10
)
