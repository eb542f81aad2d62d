-- Accounts and tweets per sign-up year cohort.
SELECT signup_year, count(DISTINCT user_id) AS accounts, count(*) AS tweets,
       count(*) / count(DISTINCT user_id) AS tweets_per_account
FROM (SELECT CAST(year(try_strptime("user".created_at, ['%a %b %d %H:%M:%S +0000 %Y', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S'])) AS INTEGER) AS signup_year, "user".id AS user_id
      FROM tweets WHERE "user".id IS NOT NULL)
WHERE signup_year IS NOT NULL GROUP BY 1
