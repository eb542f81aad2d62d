-- One activity profile per account.
WITH r AS (SELECT "user".id AS user_id, "user".screen_name AS sn, try_strptime(created_at, ['%a %b %d %H:%M:%S +0000 %Y', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS ts, lang,
                  place.country_code IS NOT NULL
                    AND coalesce(contains(text, 'Corona') OR contains(text, 'corona'), false) AS is_topic,
                  retweeted_status IS NOT NULL AS is_retweet
           FROM tweets WHERE "user".id IS NOT NULL),
     a AS (SELECT user_id, count(*) AS tweets, count(*) FILTER (WHERE is_topic) AS topic_tweets,
                  count(*) FILTER (WHERE is_retweet) AS retweets, min(ts) AS first_ts, max(ts) AS last_ts,
                  count(DISTINCT lang) AS languages
           FROM r GROUP BY 1),
     s AS (SELECT r.user_id, max(r.sn) AS screen_name FROM r JOIN a ON r.user_id = a.user_id AND r.ts = a.last_ts
           GROUP BY 1)
SELECT a.user_id, s.screen_name, tweets, topic_tweets, retweets, first_ts, last_ts, languages
FROM a LEFT JOIN s ON a.user_id = s.user_id
