-- Each run's first departure from the default origin in `events`, and its next arrival at the destination.
SELECT d, a
FROM events d JOIN events a ON a.run = d.run AND a.event_pos > d.event_pos
WHERE d.trainCategory = 'Long-distance'
  AND d.type = 'DEPARTURE' AND d.stationShortCode = 'KAJ'
  AND a.type = 'ARRIVAL' AND a.stationShortCode = 'PSL'
QUALIFY row_number() OVER (PARTITION BY d.run ORDER BY d.event_pos, a.event_pos) = 1
