WITH RECURSIVE late AS MATERIALIZED (
    SELECT trainNumber, departureDate, operatorUICCode, event_pos, run, from_station, to_station, actual_at,
           row_number() OVER (ORDER BY trainNumber, departureDate, operatorUICCode, event_pos) AS id
    FROM (SELECT from_station, to_station, unnest(arrival) FROM ({{current_legs}}))
    WHERE differenceInMinutes > 5 AND actual_at IS NOT NULL),
parents AS MATERIALIZED (
    SELECT child, first(parent ORDER BY own DESC, actual_at DESC, parent) AS parent
    FROM (SELECT c.id AS child, p.id AS parent, true AS own, p.actual_at
          FROM late c JOIN late p ON p.run = c.run AND p.event_pos = c.event_pos - 2
          WHERE p.actual_at < c.actual_at
          UNION ALL
          SELECT c.id, p.id, false, p.actual_at
          FROM late c JOIN late p USING (from_station, to_station)
          WHERE p.run <> c.run AND p.actual_at < c.actual_at
            AND p.actual_at >= c.actual_at - INTERVAL 15 MINUTES)
    GROUP BY child),
chains(root, member, depth) AS (
    SELECT id, id, 0 FROM late ANTI JOIN parents ON child = id
    UNION ALL
    SELECT root, child, depth + 1 FROM chains JOIN parents ON parent = member)
SELECT r.trainNumber, r.departureDate, r.operatorUICCode, r.event_pos, r.to_station AS stationShortCode,
       count(*) AS legs, count(DISTINCT m.run) AS runs, max(depth) AS depth
FROM chains JOIN late r ON r.id = root JOIN late m ON m.id = member
GROUP BY ALL
