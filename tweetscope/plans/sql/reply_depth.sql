-- Depth below the thread root, root id and direct replies of every tweet id.
WITH RECURSIVE ids AS (SELECT id, max(in_reply_to_status_id) FILTER (in_reply_to_status_id < id) AS reply_to FROM tweets
                       WHERE id IS NOT NULL GROUP BY id),
     p AS (SELECT i.id, CASE WHEN i.reply_to IN (SELECT id FROM ids) THEN i.reply_to END AS parent FROM ids i),
     walk(id, node, depth) AS (
       SELECT id, id, 0 FROM p
       UNION ALL
       SELECT w.id, p.parent, w.depth + 1 FROM walk w JOIN p ON p.id = w.node WHERE p.parent IS NOT NULL),
     r AS (SELECT parent AS id, count(*) AS replies FROM p WHERE parent IS NOT NULL GROUP BY 1)
SELECT w.id AS tweet_id, CAST(max(w.depth) AS INTEGER) AS depth, arg_max(w.node, w.depth) AS root_id,
       CAST(coalesce(max(r.replies), 0) AS BIGINT) AS replies
FROM walk w LEFT JOIN r ON r.id = w.id GROUP BY w.id
