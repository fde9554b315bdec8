WITH movements AS ({{reported_movements}})
SELECT d.report_id AS departure_report_id, a.report_id AS arrival_report_id,
       trainNumber, departureDate, operatorUICCode,
       d.actualTime AS departed_at, a.actualTime AS arrived_at,
       d.differenceInMinutes AS departure_delay, a.differenceInMinutes AS arrival_delay
FROM movements d JOIN movements a USING (trainNumber, departureDate, operatorUICCode)
WHERE d.type = 'DEPARTURE' AND d.stationShortCode = 'KAJ'
  AND a.type = 'ARRIVAL' AND a.stationShortCode = 'PSL'
  AND a.actualTime > d.actualTime AND a.actualTime <= d.actualTime + INTERVAL 24 HOURS
