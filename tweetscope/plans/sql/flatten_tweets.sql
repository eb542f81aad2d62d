-- One flat typed row per tweet record, no filter.
SELECT id AS tweet_id, created_at, text, lang, source, retweet_count,
       "user".id AS user_id, "user".name AS user_name, "user".screen_name AS screen_name,
       "user".location AS location, "user".verified AS verified,
       "user".friends_count AS friends_count, place.country_code AS country,
       coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat,
       [h.text FOR h IN entities.hashtags] AS hashtags,
       retweeted_status.id AS retweeted_id, retweeted_status.retweet_count AS retweeted_count
FROM tweets
