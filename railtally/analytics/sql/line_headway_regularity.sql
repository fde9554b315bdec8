SELECT commuterLineID, from_station, to_station, departureDate, count(*) AS departures,
       avg(gap) AS mean_gap_seconds, max(gap) AS max_gap_seconds, count(*) FILTER (gap < 120) AS bunched,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait_seconds
FROM (
    SELECT *, actual - lag(actual) OVER (
        PARTITION BY commuterLineID, from_station, to_station, departureDate ORDER BY actual) AS gap
    FROM (SELECT from_station, to_station, unnest(departure) FROM ({{current_legs}}))
    WHERE commuterLineID <> '' AND commercialStop AND actual IS NOT NULL)
GROUP BY ALL HAVING count(*) >= 2
