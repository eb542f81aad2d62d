-- Typed creation and sign-up times and the text time keys of every tweet.
SELECT tweet_id, created_ts, signup_ts, minute, CASE WHEN regexp_full_match(minute, '[0-9]{2}:[0-9]{2}') THEN CAST(substr(minute, 1, 2) AS INTEGER) + CAST(substr(minute, 4, 2) AS INTEGER) / 60.0::DOUBLE END AS hour, year
FROM (SELECT id AS tweet_id, try_strptime(created_at, ['%a %b %d %H:%M:%S +0000 %Y', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS created_ts, try_strptime("user".created_at, ['%a %b %d %H:%M:%S +0000 %Y', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS signup_ts,
             substr(created_at, 12, 5) AS minute, substr("user".created_at, 27, 4) AS year
      FROM tweets)
