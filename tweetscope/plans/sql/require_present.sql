-- Tweets whose language and text are both present.
SELECT id AS tweet_id, lang, text FROM tweets WHERE lang IS NOT NULL AND text IS NOT NULL
