SELECT from_station, to_station, trainCategory, measured,
       losses[(measured * 50 + 99) // 100] AS median_loss_seconds,
       losses[(measured * 90 + 99) // 100] AS advised_change_seconds
FROM (SELECT from_station, to_station, trainCategory, count(*) AS measured,
             list_sort(array_agg(loss)) AS losses
      FROM (SELECT from_station, to_station, arrival.trainCategory,
                   (arrival.actual - departure.actual) - (arrival.scheduled - departure.scheduled) AS loss
            FROM ({{current_legs}}))
      WHERE loss IS NOT NULL
      GROUP BY ALL)
