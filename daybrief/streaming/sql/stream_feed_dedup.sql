SELECT DISTINCT user_id, post_id, action, time, os FROM {{streaming.timely}} WHERE service = 'feed'
