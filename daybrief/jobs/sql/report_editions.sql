WITH early_feed AS (FROM feed_actions WHERE loaded_at < TIMESTAMP '2024-01-31 11:00:00'),
early_messages AS (FROM message_actions WHERE loaded_at < TIMESTAMP '2024-01-31 11:00:00'),
morning AS (
    WITH feed_actions AS (FROM early_feed), message_actions AS (FROM early_messages)
    FROM {{jobs.run_figures}}
)
SELECT 1 AS edition, report, metric, value, NULL::DOUBLE AS previous_value FROM morning
UNION ALL
SELECT 2, report, metric, rerun.value, morning.value
FROM {{jobs.run_figures}} AS rerun
JOIN morning USING (report, metric)
WHERE rerun.inputs IS DISTINCT FROM morning.inputs
