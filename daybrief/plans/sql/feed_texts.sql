WITH wanted AS (SELECT run_date - 1 AS date, * FROM {{plans.run_dates}}, {{plans.feed_lines}})
SELECT date,
       'Feed Report ' || date || chr(10) || chr(10) || string_agg(
           label || ': '
           || coalesce(if(metric = 'ctr', printf('%.2f%%', value), printf('%.0f', value)), 'n/a')
           || ' (' || coalesce(printf('%+.2f%%', change_day * 100), 'n/a') || ') by day ago,'
           || ' (' || coalesce(printf('%+.2f%%', change_week * 100), 'n/a') || ') by week ago',
           chr(10) ORDER BY line) AS text
FROM wanted
LEFT JOIN {{plans.feed_changes}} USING (date, metric)
GROUP BY date
