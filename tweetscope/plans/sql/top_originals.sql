-- The 10 originals with the highest seen retweet count.
SELECT original_id, author_id, max_retweet_count, retweeters
FROM (SELECT retweeted_status.id AS original_id, max(retweeted_status."user".id) AS author_id,
       count(*) AS retweet_rows, count(DISTINCT "user".id) AS retweeters,
       max(retweeted_status.retweet_count) AS max_retweet_count
FROM tweets WHERE retweeted_status.id IS NOT NULL GROUP BY 1) WHERE max_retweet_count IS NOT NULL
ORDER BY max_retweet_count DESC, original_id ASC LIMIT 10
