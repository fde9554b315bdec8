WITH states AS (
    SELECT *, last(CASE WHEN differenceInMinutes >= 10 THEN true WHEN differenceInMinutes <= 5 THEN false END
                   IGNORE NULLS) OVER (along ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS TRUE AS was_open
    FROM ({{reported_movements}})
    WHERE differenceInMinutes IS NOT NULL
    WINDOW along AS (PARTITION BY trainNumber, departureDate, operatorUICCode ORDER BY received_at, report_id)),
alerted AS (
    SELECT *, last(CASE WHEN NOT was_open THEN report_id END IGNORE NULLS) OVER (
        PARTITION BY trainNumber, departureDate, operatorUICCode ORDER BY received_at, report_id) AS opening_report_id
    FROM states WHERE was_open OR differenceInMinutes >= 10)
SELECT opening_report_id, trainNumber, departureDate, operatorUICCode,
       any_value(received_at) FILTER (NOT was_open) AS opened_at,
       any_value(stationShortCode) FILTER (NOT was_open) AS opened_station,
       any_value(received_at) FILTER (differenceInMinutes <= 5) AS closed_at,
       max(differenceInMinutes) AS peak_delay
FROM alerted
GROUP BY ALL
