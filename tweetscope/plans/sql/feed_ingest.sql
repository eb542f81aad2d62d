-- Loadable tweet lines of the feed, typed (a line is classified as blank,
-- unparsable, notice, not_tweet, bad_type or tweet; bad_type when a number,
-- boolean, object or array field holds a value of another JSON type).
WITH v AS (SELECT *, regexp_full_match(line, '[ \t\r\n]*') AS blank,
                  CASE WHEN json_valid(line) THEN line END AS j
           FROM feed_lines),
     o AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN json_keys(j) END AS keys FROM v),
     k AS (SELECT *,
             CASE WHEN blank THEN 'blank'
                  WHEN keys IS NULL THEN 'unparsable'
                  WHEN list_contains(keys, 'delete') OR list_contains(keys, 'limit')
                       OR list_contains(keys, 'warning') THEN 'notice'
                  WHEN coalesce(json_type(j, '$.id') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'not_tweet'
                  WHEN NOT (coalesce(json_type(j, '$.retweet_count') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
                   AND coalesce(json_type(j, '$.favorite_count') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
                   AND coalesce(json_type(j, '$.in_reply_to_status_id') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
                   AND coalesce(json_type(j, '$.in_reply_to_user_id') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
                   AND coalesce(json_type(j, '$.truncated') IN ('NULL', 'BOOLEAN'), true)
                   AND coalesce(json_type(j, '$.user') IN ('NULL', 'OBJECT'), true)
                   AND coalesce(json_type(j, '$.user.id') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
                   AND coalesce(json_type(j, '$.user.followers_count') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
                   AND coalesce(json_type(j, '$.user.friends_count') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
                   AND coalesce(json_type(j, '$.user.verified') IN ('NULL', 'BOOLEAN'), true)
                   AND coalesce(json_type(j, '$.place') IN ('NULL', 'OBJECT'), true)
                   AND coalesce(json_type(j, '$.coordinates') IN ('NULL', 'OBJECT'), true)
                   AND coalesce(json_type(j, '$.coordinates.coordinates') IN ('NULL', 'ARRAY'), true)
                   AND coalesce(json_type(j, '$.entities') IN ('NULL', 'OBJECT'), true)
                   AND coalesce(json_type(j, '$.entities.hashtags') IN ('NULL', 'ARRAY'), true)
                   AND coalesce(json_type(j, '$.entities.user_mentions') IN ('NULL', 'ARRAY'), true)
                   AND coalesce(json_type(j, '$.extended_tweet') IN ('NULL', 'OBJECT'), true)
                   AND coalesce(json_type(j, '$.extended_tweet.entities') IN ('NULL', 'OBJECT'), true)
                   AND coalesce(json_type(j, '$.extended_tweet.entities.hashtags') IN ('NULL', 'ARRAY'), true)
                   AND coalesce(json_type(j, '$.extended_tweet.entities.user_mentions') IN ('NULL', 'ARRAY'), true)
                   AND coalesce(json_type(j, '$.retweeted_status') IN ('NULL', 'OBJECT'), true)
                   AND coalesce(json_type(j, '$.retweeted_status.id') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
                   AND coalesce(json_type(j, '$.retweeted_status.retweet_count') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
                   AND coalesce(json_type(j, '$.retweeted_status.favorite_count') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
                   AND coalesce(json_type(j, '$.retweeted_status.user') IN ('NULL', 'OBJECT'), true)
                   AND coalesce(json_type(j, '$.retweeted_status.user.id') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
                   AND len([t FOR t IN json_type(j, '$.coordinates.coordinates[*]') IF t NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')]) = 0
                   AND len([t FOR t IN json_type(j, '$.entities.hashtags[*]') IF t NOT IN ('NULL', 'OBJECT')]) = 0
                   AND len([t FOR t IN json_type(j, '$.entities.hashtags[*].indices') IF t NOT IN ('NULL', 'ARRAY')]) = 0
                   AND len([t FOR t IN json_type(j, '$.entities.hashtags[*].indices[*]') IF t NOT IN ('NULL', 'BIGINT', 'UBIGINT')]) = 0
                   AND len([t FOR t IN json_type(j, '$.entities.user_mentions[*]') IF t NOT IN ('NULL', 'OBJECT')]) = 0
                   AND len([t FOR t IN json_type(j, '$.entities.user_mentions[*].id') IF t NOT IN ('NULL', 'BIGINT', 'UBIGINT')]) = 0
                   AND len([t FOR t IN json_type(j, '$.extended_tweet.entities.hashtags[*]') IF t NOT IN ('NULL', 'OBJECT')]) = 0
                   AND len([t FOR t IN json_type(j, '$.extended_tweet.entities.hashtags[*].indices') IF t NOT IN ('NULL', 'ARRAY')]) = 0
                   AND len([t FOR t IN json_type(j, '$.extended_tweet.entities.hashtags[*].indices[*]') IF t NOT IN ('NULL', 'BIGINT', 'UBIGINT')]) = 0
                   AND len([t FOR t IN json_type(j, '$.extended_tweet.entities.user_mentions[*]') IF t NOT IN ('NULL', 'OBJECT')]) = 0
                   AND len([t FOR t IN json_type(j, '$.extended_tweet.entities.user_mentions[*].id') IF t NOT IN ('NULL', 'BIGINT', 'UBIGINT')]) = 0) THEN 'bad_type'
                  ELSE 'tweet' END AS kind
           FROM o)
SELECT line_id, received_at, CAST(json_extract(j, '$.id') AS BIGINT) AS tweet_id,
       json_extract_string(j, '$.created_at') AS created_at,
       CAST(json_extract(j, '$.user.id') AS BIGINT) AS user_id,
       json_extract_string(j, '$.text') AS text, json_extract_string(j, '$.lang') AS lang,
       CAST(json_extract(j, '$.retweet_count') AS BIGINT) AS retweet_count,
       json_extract_string(j, '$.place.country_code') AS country,
       CAST(json_extract(j, '$.retweeted_status.id') AS BIGINT) AS retweeted_id
FROM k WHERE kind = 'tweet'
