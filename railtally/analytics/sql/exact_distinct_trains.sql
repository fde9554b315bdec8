SELECT stationShortCode, date_trunc('week', day)::DATE AS week_start,
       count(DISTINCT day) AS days, count(DISTINCT trainNumber) AS trains
FROM (SELECT *, try_cast(departureDate AS DATE) AS day FROM ({{all_events}}))
WHERE regexp_full_match(departureDate, '\d{4}-\d\d-\d\d') AND day IS NOT NULL
  AND stationShortCode IS NOT NULL AND trainNumber IS NOT NULL
GROUP BY stationShortCode, ROLLUP (week_start)
