WITH RECURSIVE events AS ({{all_events}}),
legs AS ({{registered_legs}}),
links(here, there) AS (SELECT from_station, to_station FROM legs UNION SELECT to_station, from_station FROM legs),
reach(stationShortCode, here) AS (
    SELECT stationShortCode, stationShortCode FROM stations
    UNION
    SELECT stationShortCode, there FROM reach JOIN links USING (here))
SELECT stationShortCode, min(here) AS component, count(*) AS component_size,
       (SELECT count(*) FROM links WHERE links.here = stationShortCode) AS neighbours
FROM reach
GROUP BY stationShortCode
