SELECT corridor_id, train_id, coalesce(arrival_schedule, departure_schedule)::DATE AS day,
       max(if(station_name = origin, coalesce(departure_lateness, 0), 0)) AS departure_timeliness,
       max(if(station_name = destination, coalesce(arrival_lateness, 0), 0)) AS arrival_timeliness
FROM (
    SELECT corridors.*, train_id
    FROM corridors JOIN ({{build_train_dimension}}) ON category = train_category
    WHERE regexp_full_match(list_aggregate(stop_names, 'string_agg', ','),
                            regexp_escape(origin) || '(,.*)?' || regexp_escape(destination)))
JOIN ({{build_stop_facts}}) USING (train_id)
GROUP BY ALL
