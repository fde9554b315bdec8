WITH events AS ({{current_events}})
SELECT stationShortCode, avg(scheduled - d.scheduled) AS mean_seconds_from_origin,
       count(*) AS arrivals, count(differenceInMinutes) AS measured,
       count(*) FILTER (differenceInMinutes > 5) AS late, avg(differenceInMinutes) AS mean_delay,
       avg(differenceInMinutes - d.differenceInMinutes) AS mean_delay_gained
FROM ({{corridor_trip_ends}})
JOIN events ON run = d.run AND event_pos BETWEEN d.event_pos AND a.event_pos
WHERE type = 'ARRIVAL' AND stationShortCode IS NOT NULL
GROUP BY stationShortCode
