SELECT stop_sk, stop.train_id, station_name, arrival_lateness, departure_lateness,
       train.train_id IS NOT NULL AS matched,
       train_category, operator_code, timetable_type, len(stop_names)::INT AS route_length
FROM ({{build_stop_facts}}) stop
LEFT JOIN ({{build_train_dimension}}) train ON stop.train_id = train.train_id
