-- Each tweet's hashtag texts, plain and from the full (extended) text.
SELECT id AS tweet_id, [h.text FOR h IN entities.hashtags] AS hashtags,
       [h.text FOR h IN extended_tweet.entities.hashtags] AS extended_hashtags
FROM tweets
