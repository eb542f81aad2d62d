-- Topic tweets and their accounts by every subset of day, country and language.
WITH t AS (SELECT CAST(try_strptime(created_at, ['%a %b %d %H:%M:%S +0000 %Y', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS DATE) AS day,
                  place.country_code AS country, lang, "user".id AS user_id
           FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')))
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                                 CASE WHEN grouping(lang) = 0 THEN 'lang' END), ''), 'all') AS level,
       day, country, lang, count(*) AS tweet_count, count(DISTINCT user_id) AS user_count
FROM t GROUP BY CUBE (day, country, lang) HAVING count(*) > 0
