-- Friend counts on each account's latest tweet in time, top 10.
WITH r AS (SELECT "user".id_str AS uid, try_strptime(created_at, ['%a %b %d %H:%M:%S +0000 %Y', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS ts,
                  "user".screen_name AS screen_name, "user".friends_count AS friends_count FROM tweets),
     m AS (SELECT uid, max(ts) AS mx FROM r WHERE uid IS NOT NULL AND ts IS NOT NULL GROUP BY 1)
SELECT screen_name, friends_count FROM r JOIN m ON r.uid = m.uid AND r.ts = m.mx
ORDER BY friends_count DESC NULLS LAST, screen_name ASC NULLS FIRST LIMIT 10
