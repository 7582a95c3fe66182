WITH members AS (
    SELECT line_id,
           if(json_valid(line), line, NULL)::JSON AS record,
           record ->> '$.user_id' AS raw_user,
           record ->> '$.post_id' AS raw_post,
           record ->> '$.time' AS raw_time
    FROM feed_export
), typed AS (
    SELECT *,
           if(raw_user SIMILAR TO '-?[0-9]+', try_cast(raw_user AS BIGINT), NULL) AS user_id,
           if(raw_post SIMILAR TO '-?[0-9]+', try_cast(raw_post AS BIGINT), NULL) AS post_id,
           if(json_type(record, '$.action') = 'VARCHAR', record ->> '$.action', NULL) AS action,
           if(raw_time SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
              AND raw_time >= '0001', try_cast(raw_time AS TIMESTAMP), NULL) AS time,
           CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN (raw_user IS NULL) <> (user_id IS NULL) THEN 'bad_id'
                WHEN (raw_post IS NULL) <> (post_id IS NULL) THEN 'bad_id'
                WHEN time IS NULL THEN 'bad_time'
                ELSE 'ok' END AS status
    FROM members
)
SELECT line_id, status, user_id, post_id, action, time FROM typed WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM typed WHERE status <> 'ok'
