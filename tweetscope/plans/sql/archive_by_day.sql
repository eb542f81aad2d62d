-- Rows per UTC creation day (null day for unreadable times).
SELECT CAST(try_strptime(created_at, ['%a %b %d %H:%M:%S +0000 %Y', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS DATE) AS day, count(*) AS row_count FROM tweets GROUP BY 1
