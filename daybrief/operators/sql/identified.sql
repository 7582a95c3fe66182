SELECT * FROM {{operators.activity}} WHERE user_id IS NOT NULL AND time IS NOT NULL
