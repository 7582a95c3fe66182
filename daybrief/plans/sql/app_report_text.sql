SELECT * FROM {{plans.app_texts}} WHERE date = DATE '2024-01-30'
