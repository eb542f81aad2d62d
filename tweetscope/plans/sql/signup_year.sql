-- Each tweet's author sign-up year text.
SELECT id AS tweet_id, substr("user".created_at, 27, 4) AS year FROM tweets
