SELECT user_id, post_id, action, time, time::DATE AS date FROM feed_actions WHERE action = 'like'
