WITH events AS ({{current_events}})
SELECT a AS arrival, d AS departure, a.stationShortCode
FROM events a JOIN events d ON a.run = d.run AND d.event_pos = a.event_pos + 1
WHERE a.type = 'ARRIVAL' AND a.trainStopping
  AND d.type = 'DEPARTURE' AND a.stationShortCode = d.stationShortCode
