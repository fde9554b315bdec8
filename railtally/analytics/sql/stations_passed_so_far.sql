SELECT trainNumber, departureDate, operatorUICCode, event_pos,
       (count(*) OVER so_far)::INT AS departure_no,
       array_agg(stationUICCode) OVER so_far AS stop_ids,
       array_agg(stationShortCode) OVER so_far AS stop_names
FROM ({{current_events}})
WHERE type = 'DEPARTURE'
WINDOW so_far AS (PARTITION BY run ORDER BY event_pos)
