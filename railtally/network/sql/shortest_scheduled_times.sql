WITH RECURSIVE events AS ({{all_events}}),
fastest AS MATERIALIZED (
    SELECT from_station, to_station, min(seconds) AS length
    FROM ({{registered_legs}}) WHERE seconds > 0 GROUP BY ALL),
paths(origin, stationShortCode, seconds, links) USING KEY (origin, stationShortCode) AS (
    SELECT stationShortCode, stationShortCode, 0::BIGINT, 0
    FROM stations WHERE stationShortCode IN (SELECT origin FROM corridors)
    UNION ALL
    SELECT paths.origin, to_station, min(paths.seconds + length), min(paths.links) + 1
    FROM paths
    JOIN fastest ON from_station = paths.stationShortCode
    LEFT JOIN recurring.paths known ON known.origin = paths.origin AND known.stationShortCode = to_station
    WHERE known.seconds IS NULL OR paths.seconds + length < known.seconds
    GROUP BY paths.origin, to_station)
SELECT * FROM paths
