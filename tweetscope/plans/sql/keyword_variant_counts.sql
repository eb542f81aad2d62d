-- Tweets containing each spelling of the topic words.
WITH v(pos, variant) AS (VALUES (0, 'corona'), (1, 'Corona'), (2, 'CORONA'), (3, 'coronavirus'),
       (4, 'Coronavirus'), (5, 'CoronaVirus'), (6, 'coronation'), (7, 'covid'), (8, 'Covid'), (9, 'COVID'))
SELECT variant,
       count(*) FILTER (WHERE coalesce(contains(t.text, variant), false)) AS tweets,
       count(*) FILTER (WHERE coalesce(contains(t.text, variant), false)
                        AND t.place.country_code IS NOT NULL) AS placed_tweets,
       count(*) FILTER (WHERE NOT coalesce(contains(t.text, variant), false)
                        AND coalesce(contains(t.extended_tweet.full_text, variant), false)) AS full_only
FROM v CROSS JOIN tweets t GROUP BY pos, variant ORDER BY pos
