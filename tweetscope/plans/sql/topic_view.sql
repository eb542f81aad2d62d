-- Place-tagged topic tweets flattened to author, place, hashtag and point fields.
SELECT "user".name AS user_name, "user".location AS location, text, created_at,
       "user".verified AS user_verified, retweet_count, place.country_code AS country,
       "user".location AS state,
       [h.text FOR h IN extended_tweet.entities.hashtags] AS hashtags,
       coordinates.coordinates AS coordinates, "user".id_str AS user_id
FROM tweets
WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona'))
