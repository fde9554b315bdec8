SELECT trainNumber, departureDate, operatorUICCode, trainCategory,
       array_agg(stationShortCode ORDER BY event_pos) AS stations,
       string_agg(coalesce(stationShortCode, '?'), '-' ORDER BY event_pos) AS route
FROM ({{current_events}})
WHERE event_pos = 0 OR type = 'ARRIVAL'
GROUP BY ALL
