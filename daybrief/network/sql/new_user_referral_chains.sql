WITH RECURSIVE starts AS (
    SELECT user_id, min(time) AS started FROM {{operators.identified}} GROUP BY user_id
), referred AS (
    SELECT starts.user_id, first(sent.user_id ORDER BY sent.time DESC, sent.user_id) AS referrer_id
    FROM starts
    LEFT JOIN message_actions AS sent ON sent.receiver_id = starts.user_id
                                     AND sent.user_id IS NOT NULL
                                     AND sent.time < started
                                     AND sent.time >= started - INTERVAL 168 HOURS
    GROUP BY starts.user_id
), chains AS (
    SELECT *, user_id AS root_id, 0 AS depth FROM referred WHERE referrer_id IS NULL
    UNION ALL
    SELECT referred.*, root_id, depth + 1
    FROM referred
    JOIN chains ON chains.user_id = referred.referrer_id
)
SELECT * FROM chains
