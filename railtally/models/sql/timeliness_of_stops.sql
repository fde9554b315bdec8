SELECT train_id, day,
       max(at_origin) AS KAJ_departure_timeliness, max(at_destination) AS HKI_arrival_timeliness
FROM ({{corridor_stops}})
GROUP BY train_id, day
