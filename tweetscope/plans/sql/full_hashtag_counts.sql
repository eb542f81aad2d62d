-- Case-folded hashtag uses over the full tag list of each tweet.
WITH u AS (SELECT id AS tweet_id, "user".id AS user_id, lower(h.text) AS tag
           FROM (SELECT id, "user", unnest(CASE WHEN extended_tweet IS NOT NULL
                                                THEN extended_tweet.entities.hashtags
                                                ELSE entities.hashtags END) AS h FROM tweets)
           WHERE h.text IS NOT NULL)
SELECT tag, count(*) AS use_count, count(DISTINCT tweet_id) AS tweet_count,
       count(DISTINCT user_id) AS user_count
FROM u GROUP BY 1
