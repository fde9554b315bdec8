WITH stops AS ({{build_stop_facts}}),
trains AS ({{build_train_dimension}}),
gold AS ({{timeliness_of_stops}})
SELECT trainNumber AS train_id, count(*) AS bronze_rows,
       count(DISTINCT trainNumber || departureDate || operatorUICCode) AS distinct_runs,
       count(*) FILTER (coalesce(len(timeTableRows), 0) = 0) AS empty_rows,
       coalesce(sum(len(timeTableRows)), 0)::BIGINT AS events,
       (SELECT count(*) FROM stops WHERE stops.train_id IS NOT DISTINCT FROM trainNumber) AS stop_rows,
       (SELECT count(*) FROM trains WHERE trains.train_id IS NOT DISTINCT FROM trainNumber) AS dimension_rows,
       (SELECT count(*) FROM gold WHERE gold.train_id IS NOT DISTINCT FROM trainNumber) AS gold_rows
FROM train_runs
GROUP BY trainNumber
