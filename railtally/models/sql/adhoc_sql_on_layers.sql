WITH gold AS ({{build_corridor_timeliness}})
SELECT station_name, count(*) AS stops, count(DISTINCT train_id) AS trains,
       count(*) FILTER (train_id IN (SELECT train_id FROM gold)) AS corridor_stops,
       avg(arrival_lateness) AS mean_arrival_lateness
FROM ({{build_stop_facts}})
GROUP BY station_name
