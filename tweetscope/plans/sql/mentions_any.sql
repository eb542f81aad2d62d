-- Whether each tweet's text mentions the topic.
SELECT id AS tweet_id, (contains(text, 'Corona') OR contains(text, 'corona')) AS on_topic FROM tweets
