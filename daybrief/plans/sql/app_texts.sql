WITH printed AS (
    SELECT run_date - 1 AS date,
           line,
           section,
           label || ': '
           || coalesce(if(metric IN ('ctr', 'lpu', 'mpu'),
                          printf('%.2f%%', value), printf('%.0f', value)), 'n/a')
           || if(metric = 'events_app', '',
                 ' (' || coalesce(printf('%+.2f%%', change_day * 100), 'n/a') || ') by day ago, ('
                 || coalesce(printf('%+.2f%%', change_week * 100), 'n/a') || ') by week ago') AS text
    FROM {{plans.app_scorecards}}
    JOIN {{plans.app_lines}} USING (section, metric)
), sections AS (
    SELECT date,
           min(line) AS first_line,
           section || ':' || chr(10) || string_agg(text, chr(10) ORDER BY line) AS text
    FROM printed
    GROUP BY date, section
)
SELECT date,
       'app' AS report,
       'App Report ' || date
       || string_agg(chr(10) || chr(10) || text, '' ORDER BY first_line) AS text
FROM sections
GROUP BY date
