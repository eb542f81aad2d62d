-- Topic tweets and posting accounts per UTC day and country.
SELECT day, country, count(*) AS tweet_count, count(DISTINCT user_id) AS user_count
FROM (SELECT CAST(try_strptime(created_at, ['%a %b %d %H:%M:%S +0000 %Y', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS DATE) AS day, place.country_code AS country,
             "user".id AS user_id FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')))
WHERE day IS NOT NULL GROUP BY 1, 2
