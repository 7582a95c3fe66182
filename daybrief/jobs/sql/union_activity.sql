SELECT service, user_id, post_id, action, time, date FROM {{operators.activity}}
