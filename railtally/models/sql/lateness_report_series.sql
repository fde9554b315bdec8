WITH gold AS ({{build_corridor_timeliness}})
SELECT day, train_id,
       avg(KAJ_departure_timeliness) AS departure_lateness,
       avg(HKI_arrival_timeliness) AS arrival_lateness,
       (SELECT avg(KAJ_departure_timeliness) FROM gold) AS departure_average,
       (SELECT avg(HKI_arrival_timeliness) FROM gold) AS arrival_average
FROM gold GROUP BY day, train_id ORDER BY day NULLS LAST, train_id
