-- The tweets left without the accounts whose latest snapshot is empty, and whom they still name.
WITH gone AS (
  SELECT coalesce(list(user_id), []) AS ids FROM (
    SELECT user_id FROM profiles WHERE user_id IS NOT NULL GROUP BY user_id
    HAVING arg_max(coalesce(screen_name, name, location, description, created_at, lang, CAST(verified AS VARCHAR),
                            CAST(protected AS VARCHAR), CAST(followers_count AS VARCHAR),
                            CAST(friends_count AS VARCHAR), CAST(statuses_count AS VARCHAR)) IS NULL, fetched_at)))
SELECT t.id AS tweet_id, t."user".id AS user_id,
       CASE WHEN list_contains(gone.ids, t.in_reply_to_user_id) THEN NULL ELSE t.in_reply_to_user_id END AS reply_user_id,
       [m.id FOR m IN t.entities.user_mentions IF m.id IS NULL OR NOT list_contains(gone.ids, m.id)] AS mention_ids
FROM tweets t, gone
WHERE NOT coalesce(list_contains(gone.ids, t."user".id), false)
  AND NOT coalesce(list_contains(gone.ids, t.retweeted_status."user".id), false)
