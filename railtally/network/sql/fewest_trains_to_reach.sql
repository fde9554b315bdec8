WITH RECURSIVE direct AS MATERIALIZED (
    SELECT DISTINCT origin AS here, destination AS there
    FROM ({{passenger_trips}}) WHERE trainCategory IN ('Long-distance', 'Commuter')),
reach(origin, stationShortCode, rides) USING KEY (origin, stationShortCode) AS (
    SELECT DISTINCT origin, origin, 0 FROM corridors
    UNION ALL
    SELECT DISTINCT reach.origin, there, reach.rides + 1
    FROM reach
    JOIN direct ON here = reach.stationShortCode
    ANTI JOIN recurring.reach known ON known.origin = reach.origin AND known.stationShortCode = there)
SELECT * FROM reach WHERE rides > 0
