-- The `stops` of those `trains` that run on the default corridor, with their day.
SELECT *, coalesce(arrival_schedule, departure_schedule)::DATE AS day,
       if(station_name = 'KAJ', coalesce(departure_lateness, 0), 0) AS at_origin,
       if(station_name = 'PSL', coalesce(arrival_lateness, 0), 0) AS at_destination
FROM stops
WHERE train_id IN (
    SELECT train_id FROM trains
    WHERE train_category = 'Long-distance'
      AND regexp_full_match(list_aggregate(stop_names, 'string_agg', ','), 'KAJ(,.*)?PSL'))
