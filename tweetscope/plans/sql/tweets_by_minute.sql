-- Topic tweets per minute-of-day text, dates folded together.
SELECT minute, CASE WHEN regexp_full_match(minute, '[0-9]{2}:[0-9]{2}') THEN CAST(substr(minute, 1, 2) AS INTEGER) + CAST(substr(minute, 4, 2) AS INTEGER) / 60.0::DOUBLE END AS hour, tweet_count
FROM (SELECT substr(created_at, 12, 5) AS minute, count(*) AS tweet_count
      FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')) GROUP BY 1)
ORDER BY minute ASC NULLS FIRST
