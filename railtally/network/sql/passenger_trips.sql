-- Every departure at which one can board, with every later arrival of its run at which one can alight.
WITH calls AS (
    SELECT * FROM ({{current_events}})
    WHERE commercialStop AND stationShortCode IS NOT NULL AND cancelled IS NOT TRUE)
SELECT d.trainCategory, d.stationShortCode AS origin, a.stationShortCode AS destination,
       d.scheduled AS leaves, a.scheduled AS arrives, a.differenceInMinutes AS delay
FROM calls d JOIN calls a ON a.run = d.run AND a.event_pos > d.event_pos
WHERE d.type = 'DEPARTURE' AND a.type = 'ARRIVAL'
