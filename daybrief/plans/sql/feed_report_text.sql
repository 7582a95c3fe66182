SELECT date, 'feed' AS report, text FROM {{plans.feed_texts}} WHERE date = DATE '2024-01-30'
