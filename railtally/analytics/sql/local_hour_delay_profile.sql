SELECT nullif(commuterLineID, '') AS line, isodow(local_time)::INT AS weekday,
       hour(local_time)::INT AS local_hour, count(*) AS departures,
       count(*) FILTER (differenceInMinutes > 5) AS late, avg(differenceInMinutes) AS mean_delay
FROM (SELECT *, timezone('Europe/Helsinki', to_timestamp(scheduled)) AS local_time
      FROM ({{current_events}}))
WHERE type = 'DEPARTURE' AND commercialStop AND scheduled IS NOT NULL AND differenceInMinutes IS NOT NULL
GROUP BY ALL
