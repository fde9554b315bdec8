SELECT stationShortCode, departureDate, count(*) AS late_events,
       (sum(count(*)) OVER ())::BIGINT AS all_late_events
FROM ({{all_events}})
WHERE differenceInMinutes > 5 AND stationShortCode IS NOT NULL AND departureDate IS NOT NULL
GROUP BY stationShortCode, departureDate
QUALIFY late_events * 1000 >= all_late_events
