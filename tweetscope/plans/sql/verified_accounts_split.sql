-- Distinct accounts behind topic tweets by verification status.
WITH c AS (SELECT CASE WHEN "user".verified THEN 'VERIFIED ACCOUNT' WHEN NOT "user".verified THEN 'NON-VERIFIED ACCOUNT' END AS status, count(DISTINCT "user".id_str) AS account_count
           FROM tweets WHERE place.country_code IS NOT NULL AND (contains(text, 'Corona') OR contains(text, 'corona')) GROUP BY 1),
     s AS (SELECT sum(account_count)::BIGINT AS t FROM c)
SELECT status, account_count, (((2000 * account_count + t) // (2 * t))::DOUBLE / 10) AS share_pct
FROM c, s ORDER BY status ASC NULLS FIRST
