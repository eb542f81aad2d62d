-- Typed delete, limit and stall-warning notices: lines holding one JSON object
-- with a top-level delete, limit or warning key (checked in that order).
WITH v AS (SELECT line_id, received_at, CASE WHEN json_valid(line) THEN line END AS j FROM feed_lines),
     o AS (SELECT line_id, received_at, j,
                  CASE WHEN json_type(j) = 'OBJECT' THEN json_keys(j) END AS keys FROM v)
SELECT line_id, received_at,
       CASE WHEN list_contains(keys, 'delete') THEN 'delete'
            WHEN list_contains(keys, 'limit') THEN 'limit'
            ELSE 'warning' END AS kind,
       TRY_CAST(json_extract_string(j, '$.delete.status.id') AS BIGINT) AS status_id,
       TRY_CAST(json_extract_string(j, '$.delete.status.user_id') AS BIGINT) AS user_id,
       TRY_CAST(json_extract_string(j, '$.limit.track') AS BIGINT) AS track,
       TRY_CAST(coalesce(json_extract_string(j, '$.delete.timestamp_ms'),
                         json_extract_string(j, '$.limit.timestamp_ms')) AS BIGINT) AS notice_ms,
       TRY_CAST(json_extract_string(j, '$.warning.percent_full') AS BIGINT) AS percent_full
FROM o
WHERE list_contains(keys, 'delete') OR list_contains(keys, 'limit') OR list_contains(keys, 'warning')
