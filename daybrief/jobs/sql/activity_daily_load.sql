SELECT CASE WHEN loaded_at < TIMESTAMP '2024-01-29 11:00:00' THEN 1
            WHEN loaded_at < TIMESTAMP '2024-01-30 11:00:00' THEN 2
            WHEN loaded_at < TIMESTAMP '2024-01-31 11:00:00' THEN 3
            ELSE 4 END AS load_number,
       service, user_id, post_id, action, receiver_id, os, time, loaded_at, time::DATE AS date
FROM (SELECT 'feed' AS service, * FROM feed_actions
      UNION ALL BY NAME
      SELECT 'message' AS service, * FROM message_actions)
