SELECT user_id, time, time::DATE AS date FROM feed_actions
