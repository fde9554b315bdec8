SELECT md5(trainNumber || departureDate || operatorUICCode) AS route_sk, departureDate, version,
       coalesce(len(timeTableRows), 0)::INT AS event_count, loaded_from
FROM (
    SELECT *, 'history' AS loaded_from
    FROM train_runs ANTI JOIN ({{staged_bodies}}) ON departureDate = departure_date::VARCHAR
    UNION ALL
    SELECT *, 'feed' FROM ({{staged_runs}}))
