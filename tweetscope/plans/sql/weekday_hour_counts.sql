-- Topic tweets by ISO weekday and UTC hour.
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS tweet_count
FROM (SELECT try_strptime(created_at, ['%a %b %d %H:%M:%S +0000 %Y', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS ts FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona'))) WHERE ts IS NOT NULL GROUP BY 1, 2
