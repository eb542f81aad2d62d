-- Each account's most recent profile snapshot.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC) AS rn
  FROM (SELECT DISTINCT * FROM profiles) WHERE user_id IS NOT NULL)
WHERE rn = 1
