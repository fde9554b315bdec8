WITH RECURSIVE days AS (
    SELECT DISTINCT day, epoch(day)::BIGINT AS midnight FROM ({{dated_runs}}) WHERE day IS NOT NULL),
rides AS MATERIALIZED (
    SELECT DISTINCT day, origin, destination, leaves, arrives
    FROM ({{passenger_trips}}) JOIN days ON leaves >= midnight AND arrives <= midnight + 86400
    WHERE trainCategory IN ('Long-distance', 'Commuter') AND leaves < arrives),
reach(day, here, reached) AS (
    SELECT day, destination, arrives FROM rides WHERE origin = 'KAJ'
    UNION
    SELECT reach.day, destination, arrives
    FROM reach JOIN rides ON rides.day = reach.day AND origin = here AND leaves >= reached + 180)
SELECT day, here AS stationShortCode, make_timestamp(min(reached) * 1000000) AS arrives_at
FROM reach
WHERE here <> 'KAJ'
GROUP BY ALL
