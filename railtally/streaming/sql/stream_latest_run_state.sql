WITH runs AS (
    SELECT * FROM run_updates
    WHERE (trainNumber || departureDate || operatorUICCode) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trainNumber, departureDate, operatorUICCode ORDER BY version DESC NULLS LAST) = 1),
progress AS (
    SELECT trainNumber, departureDate, operatorUICCode,
           any_value(stationShortCode) FILTER (event_pos = passed) AS last_station,
           any_value(actual_at) FILTER (event_pos = passed) AS last_time,
           any_value(differenceInMinutes) FILTER (event_pos = passed) AS last_delay,
           arg_min_null(stationShortCode, event_pos)
               FILTER (type = 'ARRIVAL' AND event_pos > coalesce(passed, -1)) AS next_station
    FROM (SELECT *, max(event_pos) FILTER (actual_at IS NOT NULL) OVER (PARTITION BY run) AS passed
          FROM ({{events_of_runs}}))
    GROUP BY ALL)
SELECT trainNumber, departureDate, operatorUICCode, version, runningCurrently, cancelled,
       last_station, last_time, last_delay, next_station
FROM runs LEFT JOIN progress USING (trainNumber, departureDate, operatorUICCode)
