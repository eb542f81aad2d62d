-- Each tweet's author verification label.
SELECT id AS tweet_id,
       CASE WHEN "user".verified THEN 'VERIFIED ACCOUNT'
            WHEN NOT "user".verified THEN 'NON-VERIFIED ACCOUNT' END AS status
FROM tweets
