SELECT stationShortCode, scheduled_at::DATE AS day, stationName, count(*) AS arrivals,
       count(*) FILTER (e.cancelled) AS cancelled, count(delay) AS measured,
       count(*) FILTER (delay <= 5) AS punctual, avg(delay) AS mean_delay, max(delay) AS max_delay
FROM (SELECT *, if(cancelled, NULL, differenceInMinutes) AS delay FROM ({{current_events}})) e
LEFT JOIN stations USING (stationShortCode)
WHERE type = 'ARRIVAL' AND trainStopping AND stationShortCode IS NOT NULL AND scheduled IS NOT NULL
GROUP BY ALL
