SELECT trainNumber, departureDate, operatorUICCode, event_pos, causes[1].categoryCode AS label
FROM ({{current_events}})
WHERE label IS NOT NULL
