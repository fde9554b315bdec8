-- All declared checks on the four tables built from `runs`.
WITH events AS ({{events_of_runs}}),
stops AS ({{stops_of_events}}),
trains AS ({{trains_of_events}}),
cells AS (
    SELECT 'bronze' AS table_name,
           unnest(['route_sk', 'trainNumber', 'operatorUICCode', 'operatorShortCode',
                   'timetableType']) AS column_name,
           unnest([md5(trainNumber || departureDate || operatorUICCode), trainNumber::VARCHAR,
                   operatorUICCode::VARCHAR, operatorShortCode, timetableType]) AS cell
    FROM runs
    UNION ALL
    SELECT 'd_train', * FROM (SELECT COLUMNS(*)::VARCHAR FROM trains)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'f_stop', * FROM (SELECT COLUMNS('stop_sk|train_id|station_')::VARCHAR FROM stops)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gold', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ({{timeliness_of_stops}}))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))),
declared AS (
    SELECT table_name, unnest(column_names) AS column_name, check_name
    FROM (VALUES
        ('bronze', 'not_null', ['route_sk', 'trainNumber', 'operatorUICCode', 'operatorShortCode']),
        ('bronze', 'unique', ['route_sk']),
        ('bronze', 'accepted_values', ['timetableType']),
        ('d_train', 'not_null', ['train_id', 'train_category', 'operator_id', 'operator_code',
                                 'stop_ids', 'stop_names', 'stop_names_string']),
        ('d_train', 'accepted_values', ['timetable_type']),
        ('f_stop', 'not_null', ['stop_sk', 'train_id', 'station_id', 'station_name']),
        ('f_stop', 'unique', ['stop_sk']),
        ('gold', 'not_null', ['train_id', 'day', 'KAJ_departure_timeliness', 'HKI_arrival_timeliness'])
    ) AS lists(table_name, check_name, column_names))
SELECT table_name, column_name, check_name,
       CASE check_name
           WHEN 'not_null' THEN coalesce(sum(times) FILTER (cell IS NULL), 0)
           WHEN 'unique' THEN count(cell) FILTER (times > 1)
           ELSE count(cell) FILTER (cell NOT IN ('ADHOC', 'REGULAR'))
       END::BIGINT AS failures,
       failures = 0 AS passed
FROM declared
LEFT JOIN (SELECT *, count(*) AS times FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name, check_name
