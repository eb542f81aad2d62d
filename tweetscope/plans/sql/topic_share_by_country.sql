-- Share of each tagged country's tweets that mention the topic.
SELECT country, tweets, topic_tweets, (((2000 * topic_tweets + tweets) // (2 * tweets))::DOUBLE / 10) AS topic_pct
FROM (SELECT place.country_code AS country, count(*) AS tweets,
             count(*) FILTER (WHERE coalesce(contains(text, 'Corona') OR contains(text, 'corona'), false)) AS topic_tweets
      FROM tweets WHERE place.country_code IS NOT NULL GROUP BY 1)
