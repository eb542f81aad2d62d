-- One row per non-null hashtag use.
SELECT tweet_id, user_id, h.text AS hashtag
FROM (SELECT id AS tweet_id, "user".id AS user_id, unnest(entities.hashtags) AS h FROM tweets)
WHERE h.text IS NOT NULL
