SELECT 'feed' AS service, user_id, post_id, action, time, time::DATE AS date, os, loaded_at
FROM feed_actions
UNION ALL
SELECT 'message', user_id, NULL, NULL, time, time::DATE, os, loaded_at
FROM message_actions
