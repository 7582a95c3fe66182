SELECT date, user_id FROM {{operators.activity}}
