-- Tweets and topic tweets per tagged country.
SELECT c.country, c.tweets, coalesce(t.topic_tweets, 0) AS topic_tweets
FROM (SELECT place.country_code AS country, count(*) AS tweets
      FROM tweets WHERE place.country_code IS NOT NULL GROUP BY 1) c
LEFT JOIN (SELECT place.country_code AS country, count(*) AS topic_tweets
           FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')) GROUP BY 1) t
  ON c.country = t.country
