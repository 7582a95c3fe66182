WITH listed AS (SELECT user_id FROM {{analysis.burst_accounts}}),
kept_feed AS (FROM feed_actions ANTI JOIN listed USING (user_id)),
kept_messages AS (FROM message_actions ANTI JOIN listed USING (user_id)),
scorecards AS (
    WITH feed_actions AS (FROM kept_feed), message_actions AS (FROM kept_messages)
    SELECT *, len([age FOR age IN [1, 2, 8] IF run_date - age < DATE '2023-11-02']) AS archived
    FROM {{plans.app_scorecards}}
    WHERE run_date <= DATE '2024-01-31'
)
SELECT run_date,
       section,
       metric,
       if(metric = 'posts' AND archived >= 3, NULL, value) AS value,
       if(metric = 'posts' AND archived >= 2, NULL, change_day) AS change_day,
       if(metric = 'posts' AND archived >= 1, NULL, change_week) AS change_week,
       archived::INTEGER AS archived_days
FROM scorecards
