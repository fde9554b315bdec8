SELECT trainNumber, departureDate, operatorUICCode, event_pos, stationShortCode,
       differenceInMinutes AS reported_minutes, actual - scheduled AS computed_seconds,
       if(differenceInMinutes IS NULL, 'missing', 'mismatch') AS problem
FROM ({{current_events}})
WHERE computed_seconds IS NOT NULL
  AND (differenceInMinutes IS NULL OR abs(differenceInMinutes * 60 - computed_seconds) > 60)
