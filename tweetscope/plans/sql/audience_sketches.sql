-- Distinct topic posters of the seven days up to each day, and those also seen in the seven days before.
-- The job estimates these; up to its sketch size it is exact.
WITH t AS (SELECT DISTINCT CAST(try_strptime(created_at, ['%a %b %d %H:%M:%S +0000 %Y', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS DATE) AS day,
                  "user".id AS user_id
           FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona'))),
     d AS (SELECT DISTINCT day AS last_day FROM t WHERE day IS NOT NULL),
     u AS (SELECT last_day, user_id, max(day > last_day - 7) AS now, max(day <= last_day - 7) AS before
           FROM d JOIN t ON day <= last_day AND day > last_day - 14 WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT CAST(last_day - 6 AS DATE) AS first_day, last_day,
       CAST(count(user_id) FILTER (now) AS DOUBLE) AS accounts, CAST(count(user_id) FILTER (now AND before) AS DOUBLE) AS returning
FROM d LEFT JOIN u USING (last_day) GROUP BY last_day
