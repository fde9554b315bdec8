WITH stops AS ({{build_stop_facts}}), trains AS ({{build_train_dimension}})
SELECT station_name, categoryCode, count(*) AS stops, count(DISTINCT train_id) AS trains,
       avg(delay) AS mean_delay, max(delay) AS max_delay
FROM (SELECT DISTINCT stop_sk, train_id, station_name,
             greatest(arrival_lateness, departure_lateness) AS delay,
             unnest(json_extract(lateness_causes, '$[*]')) ->> 'categoryCode' AS categoryCode
      FROM ({{corridor_stops}}) WHERE stop_sk IS NOT NULL)
GROUP BY ALL
