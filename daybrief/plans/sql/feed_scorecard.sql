SELECT DATE '2024-01-30' AS date, 'Feed' AS section, lines.metric, value, change_day, change_week
FROM {{plans.feed_lines}} AS lines
LEFT JOIN {{plans.feed_changes}} AS changes
    ON changes.metric = lines.metric AND changes.date = DATE '2024-01-30'
