SELECT user_id, post_id, action, time FROM feed_actions
