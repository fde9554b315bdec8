-- The legs of `events` between two different registered stations.
SELECT from_station, to_station, arrival.scheduled - departure.scheduled AS seconds
FROM ({{legs_of_events}})
WHERE from_station <> to_station
  AND from_station IN (SELECT stationShortCode FROM stations)
  AND to_station IN (SELECT stationShortCode FROM stations)
