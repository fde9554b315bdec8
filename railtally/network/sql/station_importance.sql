WITH RECURSIVE events AS ({{current_events}}),
links AS MATERIALIZED (
    SELECT from_station, to_station, count(*) AS weight FROM ({{registered_legs}}) GROUP BY ALL),
nodes AS MATERIALIZED (
    SELECT code, sum(entering)::BIGINT AS legs_in, sum(leaving)::BIGINT AS legs_out, count(*) OVER () AS n
    FROM (SELECT to_station AS code, weight AS entering, 0 AS leaving FROM links
          UNION ALL SELECT from_station, 0, weight FROM links)
    GROUP BY code),
moves AS MATERIALIZED (
    SELECT a.code AS giver, b.code AS taker, a.n,
           if(a.legs_out = 0, 1 / a.n, coalesce(weight, 0) / a.legs_out) AS share
    FROM nodes a JOIN nodes b USING (n) LEFT JOIN links ON from_station = a.code AND to_station = b.code),
scores(step, code, score) AS (
    SELECT 0, code, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, taker, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN moves ON giver = code WHERE step < 20 GROUP BY step, taker, n)
SELECT code AS stationShortCode, score, legs_in, legs_out
FROM scores JOIN nodes USING (code) WHERE step = 20
