SELECT origin, destination, count(*) AS trips, count(delay) AS measured,
       count(*) FILTER (delay <= 5) AS punctual, avg(delay) AS mean_arrival_delay,
       min(arrives - leaves) FILTER (arrives > leaves) AS fastest_seconds
FROM ({{passenger_trips}})
WHERE origin <> destination
GROUP BY ALL
