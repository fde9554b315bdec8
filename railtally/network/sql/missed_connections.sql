WITH calls AS (SELECT * FROM ({{current_events}}) WHERE commercialStop)
SELECT a.trainNumber, a.departureDate, a.operatorUICCode, a.event_pos, a.stationShortCode,
       d.trainNumber AS connecting_train, d.scheduled - a.scheduled AS planned_seconds,
       d.actual - a.actual AS actual_seconds,
       CASE WHEN a.cancelled OR d.cancelled THEN 'cancelled'
            WHEN actual_seconds IS NULL THEN 'unknown'
            WHEN actual_seconds < 180 THEN 'missed' ELSE 'made' END AS outcome
FROM calls a
JOIN calls d ON d.stationShortCode = a.stationShortCode
            AND d.scheduled BETWEEN a.scheduled + 180 AND a.scheduled + 3600
WHERE a.type = 'ARRIVAL' AND a.trainCategory = 'Long-distance'
  AND d.type = 'DEPARTURE' AND d.trainCategory = 'Commuter'
QUALIFY row_number() OVER (
    PARTITION BY a.run, a.event_pos
    ORDER BY d.scheduled, d.trainNumber, d.departureDate, d.operatorUICCode, d.event_pos) = 1
