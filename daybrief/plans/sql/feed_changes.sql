WITH facts AS {{plans.feed_values}}
SELECT facts.*,
       (facts.value - day_ago.value) / nullif(day_ago.value, 0) AS change_day,
       (facts.value - week_ago.value) / nullif(week_ago.value, 0) AS change_week
FROM facts
LEFT JOIN facts AS day_ago ON day_ago.metric = facts.metric AND day_ago.date = facts.date - 1
LEFT JOIN facts AS week_ago ON week_ago.metric = facts.metric AND week_ago.date = facts.date - 7
