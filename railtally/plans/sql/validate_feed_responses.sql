WITH responses AS (
    SELECT DISTINCT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS document
    FROM feed_responses),
runs AS (SELECT fetch_id, unnest(json_extract(document, '$[*]')) AS item FROM responses),
events AS (SELECT fetch_id, unnest(json_extract(item, '$.timeTableRows[*]')) AS item FROM runs),
causes AS (SELECT fetch_id, unnest(json_extract(item, '$.causes[*]')) AS item FROM events),
-- Every place in a run, event or cause that takes something other than a string.
typed AS (
    SELECT level, '$' || unnest(fields) AS place, kind
    FROM (VALUES
        ('run', 'OBJECT', ['']),
        ('run', 'ARRAY', ['.timeTableRows']),
        ('run', 'long', ['.trainNumber', '.version']),
        ('run', 'int', ['.operatorUICCode']),
        ('run', 'BOOLEAN', ['.runningCurrently', '.cancelled']),
        ('event', 'OBJECT', ['', '.trainReady']),
        ('event', 'ARRAY', ['.causes']),
        ('event', 'long', ['.differenceInMinutes']),
        ('event', 'int', ['.stationUICCode']),
        ('event', 'BOOLEAN', ['.trainStopping', '.commercialStop', '.cancelled', '.unknownDelay',
                              '.trainReady.accepted']),
        ('cause', 'OBJECT', ['', '.passengerTerm']),
        ('cause', 'int', ['.id', '.categoryCodeId', '.detailedCategoryCodeId', '.thirdCategoryCodeId'])
    ) AS lists(level, kind, fields)),
misfits AS (
    SELECT fetch_id, json_type(item, place) AS found
    FROM (SELECT 'run' AS level, * FROM runs
          UNION ALL SELECT 'event', * FROM events
          UNION ALL SELECT 'cause', * FROM causes)
    JOIN typed USING (level)
    WHERE CASE
        WHEN found IS NULL THEN false
        WHEN found = 'NULL' THEN level = 'run' AND place = '$'
        WHEN kind = 'long' THEN found NOT LIKE '%BIGINT' OR try_cast(item ->> place AS BIGINT) IS NULL
        WHEN kind = 'int' THEN found NOT LIKE '%BIGINT' OR try_cast(item ->> place AS INT) IS NULL
        ELSE found <> kind END)
SELECT * EXCLUDE (size), CASE WHEN verdict IN ('ok', 'empty') THEN size END AS run_count
FROM (
    SELECT fetch_id, feed_id, departure_date, json_array_length(document)::BIGINT AS size,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN document IS NULL THEN 'malformed'
                WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
                WHEN fetch_id IN (SELECT fetch_id FROM misfits) THEN 'wrong_type'
                WHEN size = 0 THEN 'empty'
                ELSE 'ok' END AS verdict
    FROM responses)
