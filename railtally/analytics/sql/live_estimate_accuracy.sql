WITH reports AS (SELECT DISTINCT * FROM stop_reports),
truths AS (
    SELECT trainNumber, departureDate, operatorUICCode, event_pos,
           last(actualTime ORDER BY received_at, report_id) AS true_time
    FROM reports WHERE actualTime IS NOT NULL GROUP BY ALL),
scored AS (
    SELECT estimateSource, (epoch_us(true_time) - epoch_us(received_at)) / 60e6 AS ahead,
           (epoch_us(liveEstimateTime) - epoch_us(true_time)) / 1e6 AS miss
    FROM reports JOIN truths USING (trainNumber, departureDate, operatorUICCode, event_pos)
    WHERE liveEstimateTime IS NOT NULL AND received_at < true_time)
SELECT estimateSource,
       CASE WHEN ahead < 5 THEN 'under_5' WHEN ahead < 15 THEN 'under_15'
            WHEN ahead < 30 THEN 'under_30' ELSE '30_plus' END AS horizon,
       count(*) AS estimates, avg(miss) AS mean_error, avg(abs(miss)) AS mean_absolute_error,
       count(*) FILTER (abs(miss) <= 60) AS within_minute
FROM scored
GROUP BY ALL
