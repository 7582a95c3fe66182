SELECT user_id, time FROM message_actions
