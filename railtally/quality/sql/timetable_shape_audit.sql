WITH findings AS (
    SELECT trainNumber, departureDate, operatorUICCode, event_pos, [
        CASE WHEN type IS DISTINCT FROM if(event_pos % 2 = 0, 'DEPARTURE', 'ARRIVAL')
             THEN 'wrong_type' END,
        CASE WHEN event_pos % 2 = 0 AND event_pos > 0
              AND stationShortCode IS DISTINCT FROM lag(stationShortCode) OVER along
             THEN 'station_mismatch' END,
        CASE WHEN scheduled IS NULL THEN 'time_missing' END,
        CASE WHEN scheduled < lag(scheduled) OVER along THEN 'time_backwards' END] AS defects
    FROM ({{current_events}})
    WINDOW along AS (PARTITION BY run ORDER BY event_pos)
    UNION ALL
    SELECT trainNumber, departureDate, operatorUICCode, NULL,
           [CASE WHEN coalesce(len(timeTableRows), 0) = 0 THEN 'no_events'
                 WHEN len(timeTableRows) % 2 = 1 THEN 'odd_count' END]
    FROM ({{current_runs}}))
SELECT trainNumber, departureDate, operatorUICCode, defect,
       count(*) AS occurrences, min(event_pos) AS first_pos
FROM (SELECT *, unnest(defects) AS defect FROM findings)
WHERE defect IS NOT NULL
GROUP BY ALL
