-- One row per version of an account's handle, name, location and verified flag.
WITH s AS (SELECT DISTINCT user_id, fetched_at, screen_name, name, location, verified FROM
             (SELECT DISTINCT * FROM profiles)),
     m AS (SELECT *, CASE WHEN lag(fetched_at) OVER w IS NULL
                            OR screen_name IS DISTINCT FROM lag(screen_name) OVER w
                            OR name IS DISTINCT FROM lag(name) OVER w
                            OR location IS DISTINCT FROM lag(location) OVER w
                            OR verified IS DISTINCT FROM lag(verified) OVER w THEN 1 ELSE 0 END AS start
           FROM s WINDOW w AS (PARTITION BY user_id ORDER BY fetched_at)),
     v AS (SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY fetched_at
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM m),
     g AS (SELECT user_id, version, min(fetched_at) AS valid_from, count(*) AS snapshots,
                  arg_min(screen_name, fetched_at) AS screen_name, arg_min(name, fetched_at) AS name,
                  arg_min(location, fetched_at) AS location, arg_min(verified, fetched_at) AS verified
           FROM v GROUP BY 1, 2)
SELECT user_id, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
       screen_name, name, location, verified, snapshots
FROM g
