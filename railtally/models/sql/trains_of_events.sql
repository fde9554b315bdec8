-- The train dimension of `events`.
WITH route AS (
    SELECT trainNumber, trainCategory, operatorUICCode, operatorShortCode, timetableType,
           stationUICCode, stationShortCode,
           row_number() OVER (PARTITION BY trainNumber ORDER BY
               scheduled_at, route_sk, event_pos, version, departureDate, operatorUICCode) AS n
    FROM events QUALIFY n % 2 = 1),
spans AS (
    SELECT trainNumber AS train_id, trainCategory AS train_category, max(n) AS last_n,
           arg_min_null(operatorUICCode, n) AS operator_id,
           arg_min_null(operatorShortCode, n) AS operator_code,
           arg_min_null(timetableType, n) AS timetable_type
    FROM route GROUP BY 1, 2)
SELECT spans.* EXCLUDE (last_n),
       array_agg(stationUICCode ORDER BY n) AS stop_ids,
       array_agg(stationShortCode ORDER BY n) AS stop_names,
       string_agg(stationShortCode, '-' ORDER BY n) AS stop_names_string
FROM spans JOIN route ON trainNumber IS NOT DISTINCT FROM train_id AND n <= last_n
GROUP BY ALL
