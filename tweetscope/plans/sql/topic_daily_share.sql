-- Per UTC day: tweets, place-tagged tweets, topic tweets and the topic share of tagged ones.
SELECT day, tweets, placed_tweets, topic_tweets,
       CASE WHEN placed_tweets > 0
            THEN (((2000 * topic_tweets + placed_tweets) // (2 * placed_tweets))::DOUBLE / 10) END AS topic_pct
FROM (SELECT CAST(try_strptime(created_at, ['%a %b %d %H:%M:%S +0000 %Y', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS DATE) AS day, count(*) AS tweets,
             count(*) FILTER (WHERE place.country_code IS NOT NULL) AS placed_tweets,
             count(*) FILTER (WHERE place.country_code IS NOT NULL
                              AND coalesce(contains(text, 'Corona') OR contains(text, 'corona'), false)) AS topic_tweets
      FROM tweets GROUP BY 1)
WHERE day IS NOT NULL
