WITH stops AS ({{build_stop_facts}}), trains AS ({{build_train_dimension}})
SELECT stop_sk, train_id, station_name, day,
       greatest(at_destination, 0) AS arrival_late, least(at_destination, 0) AS arrival_early,
       greatest(at_origin, 0) AS departure_late, least(at_origin, 0) AS departure_early
FROM ({{corridor_stops}})
