WITH fields AS (
    SELECT line_id,
           string_split(regexp_replace(line, '\r\z', ''), chr(9)) AS parts,
           nullif(parts[1], '\N') AS raw_user,
           parts[2] AS raw_time,
           nullif(parts[3], '\N') AS raw_other
    FROM message_export
), typed AS (
    SELECT *,
           if(raw_user SIMILAR TO '-?[0-9]+', try_cast(raw_user AS BIGINT), NULL) AS user_id,
           if(raw_other SIMILAR TO '-?[0-9]+', try_cast(raw_other AS BIGINT), NULL) AS receiver_id,
           if(raw_time SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
              AND raw_time >= '0001', try_cast(raw_time AS TIMESTAMP), NULL) AS time,
           CASE WHEN len(parts) IS DISTINCT FROM 3 THEN 'malformed'
                WHEN parts = ['user_id', 'time', 'receiver_id'] THEN 'header'
                WHEN (raw_user IS NULL) <> (user_id IS NULL) THEN 'bad_id'
                WHEN (raw_other IS NULL) <> (receiver_id IS NULL) THEN 'bad_id'
                WHEN time IS NULL THEN 'bad_time'
                ELSE 'ok' END AS status
    FROM fields
)
SELECT line_id, status, user_id, time, receiver_id FROM typed WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM typed WHERE status <> 'ok'
