-- Each tweet's client app name next to its raw source.
SELECT id AS tweet_id, source,
       CASE WHEN regexp_extract(source, '(?s)^[^>]*>(.*?)</a>', 1) = '' THEN source
            ELSE regexp_extract(source, '(?s)^[^>]*>(.*?)</a>', 1) END AS client
FROM tweets
