SELECT from_station, to_station, count(*) AS legs, count(loss) AS measured,
       avg(planned) FILTER (loss IS NOT NULL) AS mean_scheduled_seconds,
       avg(loss) AS mean_loss_seconds, max(loss) AS max_loss_seconds,
       count(*) FILTER (loss > 60) AS slow_legs
FROM (SELECT from_station, to_station, arrival.scheduled - departure.scheduled AS planned,
             arrival.actual - departure.actual - planned AS loss
      FROM ({{current_legs}}))
GROUP BY ALL
