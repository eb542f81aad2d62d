-- Greatest created_at text per account.
SELECT "user".id_str AS user_id, max(created_at) AS latest_created_at FROM tweets GROUP BY 1
