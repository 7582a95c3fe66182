WITH facts AS (
    SELECT date,
           unnest(['users_message', 'messages', 'mpu']) AS metric,
           unnest([users_message, messages, mpu]) AS value
    FROM {{plans.message_engagement}}
)
SELECT facts.*,
       (value - day_ago) / nullif(day_ago, 0) AS change_day,
       (value - week_ago) / nullif(week_ago, 0) AS change_week
FROM facts
LEFT JOIN (SELECT date + 1 AS date, metric, value AS day_ago FROM facts) USING (date, metric)
LEFT JOIN (SELECT date + 7 AS date, metric, value AS week_ago FROM facts) USING (date, metric)
