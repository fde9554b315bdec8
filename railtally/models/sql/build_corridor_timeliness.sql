WITH stops AS ({{build_stop_facts}}), trains AS ({{build_train_dimension}})
SELECT * FROM ({{timeliness_of_stops}})
