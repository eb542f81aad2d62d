-- Each tweet's creation time of day in decimal hours.
SELECT tweet_id, CASE WHEN regexp_full_match(minute, '[0-9]{2}:[0-9]{2}') THEN CAST(substr(minute, 1, 2) AS INTEGER) + CAST(substr(minute, 4, 2) AS INTEGER) / 60.0::DOUBLE END AS hour
FROM (SELECT id AS tweet_id, substr(created_at, 12, 5) AS minute FROM tweets)
