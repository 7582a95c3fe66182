SELECT 'feed_stat' AS figure,
       'Feed statistics by the 7 days' AS figure_title,
       line AS panel,
       label AS panel_title,
       metric,
       date,
       value
FROM {{plans.feed_values}}
JOIN {{plans.feed_lines}} USING (metric)
WHERE date BETWEEN DATE '2024-01-23' AND DATE '2024-01-30'
