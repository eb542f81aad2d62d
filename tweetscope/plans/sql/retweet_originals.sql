-- Per retweeted original: author, retweet rows, retweeters, highest count.
SELECT retweeted_status.id AS original_id, max(retweeted_status."user".id) AS author_id,
       count(*) AS retweet_rows, count(DISTINCT "user".id) AS retweeters,
       max(retweeted_status.retweet_count) AS max_retweet_count
FROM tweets WHERE retweeted_status.id IS NOT NULL GROUP BY 1
