SELECT stationShortCode, departureDate, count(*) AS arrivals,
       count(*) FILTER (differenceInMinutes > 5) AS late_arrivals
FROM ({{current_events}})
WHERE type = 'ARRIVAL' AND stationShortCode IS NOT NULL
GROUP BY ALL
