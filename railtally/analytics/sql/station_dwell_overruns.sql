SELECT stationShortCode, trainCategory, count(*) AS visits,
       avg(planned) AS mean_planned_seconds, avg(stood) AS mean_actual_seconds,
       count(*) FILTER (stood - planned > 60) AS overruns,
       sum(if(stood - planned > 60, stood - planned, 0))::BIGINT AS overrun_seconds
FROM (SELECT stationShortCode, arrival.trainCategory,
             departure.scheduled - arrival.scheduled AS planned, departure.actual - arrival.actual AS stood
      FROM ({{current_visits}}))
WHERE planned IS NOT NULL AND stood IS NOT NULL
GROUP BY ALL
