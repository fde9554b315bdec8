-- The stop facts of `events`.
SELECT stop_sk,
       any_value(trainNumber) FILTER (n = 1) AS train_id,
       any_value(stationUICCode) FILTER (n = 1) AS station_id,
       any_value(stationShortCode) FILTER (n = 1) AS station_name,
       max(differenceInMinutes) FILTER (arrives) AS arrival_lateness,
       max(differenceInMinutes) FILTER (departs) AS departure_lateness,
       any_value(scheduled_at) FILTER (n = 1 AND arrives) AS arrival_schedule,
       any_value(scheduled_at) FILTER (n = 1 AND departs) AS departure_schedule,
       max(actualTime) FILTER (arrives) AS arrival_actual,
       max(actualTime) FILTER (departs) AS departure_actual,
       regexp_replace(regexp_replace(to_json(flatten(array_agg(coalesce(causes, []) ORDER BY n)))::VARCHAR,
           ',"\w+":null', '', 'g'), '"\w+":null,?', '', 'g') AS lateness_causes
FROM (
    SELECT *, type = 'ARRIVAL' AS arrives, type = 'DEPARTURE' AS departs,
           md5(route_sk || stationShortCode) AS stop_sk,
           row_number() OVER (PARTITION BY stop_sk ORDER BY
               route_sk, event_pos, version, trainNumber, departureDate, operatorUICCode) AS n
    FROM events)
GROUP BY stop_sk
