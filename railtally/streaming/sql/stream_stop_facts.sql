SELECT trainNumber, departureDate, operatorUICCode, stationShortCode,
       any_value(actualTime) FILTER (newest AND type = 'ARRIVAL') AS arrival_actual,
       any_value(differenceInMinutes) FILTER (newest AND type = 'ARRIVAL') AS arrival_lateness,
       any_value(actualTime) FILTER (newest AND type = 'DEPARTURE') AS departure_actual,
       any_value(differenceInMinutes) FILTER (newest AND type = 'DEPARTURE') AS departure_lateness,
       count(*) AS reports
FROM (SELECT *, row_number() OVER (
                    PARTITION BY trainNumber, departureDate, operatorUICCode, stationShortCode, type
                    ORDER BY received_at DESC, report_id DESC) = 1 AS newest
      FROM ({{reported_movements}}))
WHERE type IN ('ARRIVAL', 'DEPARTURE') AND stationShortCode IS NOT NULL
GROUP BY ALL
