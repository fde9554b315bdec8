-- Each departure in `events` with the arrival that directly follows it.
SELECT d AS departure, a AS arrival,
       d.stationShortCode AS from_station, a.stationShortCode AS to_station
FROM events d JOIN events a ON a.run = d.run AND a.event_pos = d.event_pos + 1
WHERE d.type = 'DEPARTURE' AND a.type = 'ARRIVAL'
  AND d.stationShortCode IS NOT NULL AND a.stationShortCode IS NOT NULL
