-- One row per hashtag element with its 1-based position.
WITH x AS (SELECT id AS tweet_id, "user".id AS user_id, entities.hashtags AS hs
           FROM tweets WHERE len(entities.hashtags) > 0)
SELECT tweet_id, user_id, CAST(i AS INTEGER) AS position, hs[i].text AS hashtag,
       lower(hs[i].text) AS tag_lower
FROM (SELECT tweet_id, user_id, hs, unnest(generate_series(1, len(hs))) AS i FROM x)
