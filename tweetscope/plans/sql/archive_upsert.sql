-- The archive merged with the loaded feed tweets: one row per tweet id, greatest counts,
-- descriptive fields from the archive (else the feed line with the greatest line_id).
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
           FROM o),
     f AS (SELECT CAST(json_extract(j, '$.id') AS BIGINT) AS tweet_id, line_id,
                  {'created_at': json_extract_string(j, '$.created_at'),
                   'user_id': CAST(json_extract(j, '$.user.id') AS BIGINT),
                   'text': json_extract_string(j, '$.text'), 'lang': json_extract_string(j, '$.lang'),
                   'country': json_extract_string(j, '$.place.country_code')} AS attrs,
                  CAST(json_extract(j, '$.retweet_count') AS BIGINT) AS rc,
                  CAST(json_extract(j, '$.favorite_count') AS BIGINT) AS fc
           FROM k WHERE kind = 'tweet'),
     fa AS (SELECT tweet_id, arg_max(attrs, line_id) AS attrs, max(rc) AS rc, max(fc) AS fc
            FROM f GROUP BY tweet_id),
     a AS (SELECT id AS tweet_id,
                  min({'m0': created_at IS NULL, 'created_at': created_at,
                       'm1': "user".id IS NULL, 'user_id': "user".id,
                       'm2': text IS NULL, 'text': text, 'm3': lang IS NULL, 'lang': lang,
                       'm4': place.country_code IS NULL, 'country': place.country_code}) AS attrs,
                  max(retweet_count) AS rc, max(favorite_count) AS fc
           FROM tweets WHERE id IS NOT NULL GROUP BY id)
SELECT coalesce(a.tweet_id, fa.tweet_id) AS tweet_id,
       CASE WHEN a.tweet_id IS NOT NULL THEN a.attrs.created_at ELSE fa.attrs.created_at END AS created_at,
       CASE WHEN a.tweet_id IS NOT NULL THEN a.attrs.user_id ELSE fa.attrs.user_id END AS user_id,
       CASE WHEN a.tweet_id IS NOT NULL THEN a.attrs.text ELSE fa.attrs.text END AS text,
       CASE WHEN a.tweet_id IS NOT NULL THEN a.attrs.lang ELSE fa.attrs.lang END AS lang,
       CASE WHEN a.tweet_id IS NOT NULL THEN a.attrs.country ELSE fa.attrs.country END AS country,
       greatest(a.rc, fa.rc) AS retweet_count, greatest(a.fc, fa.fc) AS favorite_count,
       CASE WHEN a.tweet_id IS NOT NULL THEN 'archive' ELSE 'feed' END AS origin
FROM a FULL OUTER JOIN fa ON a.tweet_id = fa.tweet_id
