SELECT DISTINCT user_id, date FROM {{operators.identified}}
