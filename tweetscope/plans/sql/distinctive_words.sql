-- The ten words of each country that many of its accounts and few other countries use.
WITH topic AS (SELECT place.country_code AS country, "user".id AS user_id,
                      regexp_replace(text, 'https?://\S*|@[\p{L}\p{Nd}_]+', ' ', 'g') AS text
               FROM tweets
               WHERE place.country_code <> '' AND (contains(text, 'Corona') OR contains(text, 'corona'))),
     uses AS (SELECT country, user_id, unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+')) AS word
              FROM topic WHERE user_id IS NOT NULL),
     counted AS (SELECT country, lower(word) AS word, count(DISTINCT user_id) AS accounts
                 FROM uses WHERE regexp_matches(word, '\p{L}') GROUP BY 1, 2),
     scored AS (SELECT *, round(accounts * ln(((SELECT count(DISTINCT country) FROM topic) + 1)
                                              / (count(*) OVER (PARTITION BY word) + 1)), 6) AS score
                FROM counted)
SELECT country, word, CAST(row_number() OVER (PARTITION BY country ORDER BY score DESC, word) AS INTEGER) AS word_rank,
       accounts, score
FROM scored QUALIFY word_rank <= 10
