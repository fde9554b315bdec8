WITH dated AS (SELECT operatorUICCode, day, trainNumber FROM ({{dated_runs}}) WHERE day IS NOT NULL),
calendar AS (
    SELECT operatorUICCode,
           unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM dated))::DATE AS day
    FROM (SELECT DISTINCT operatorUICCode FROM dated)),
volumes AS (
    SELECT operatorUICCode, day, count(trainNumber) AS runs
    FROM calendar LEFT JOIN dated USING (operatorUICCode, day) GROUP BY ALL)
SELECT today.*, median(earlier.runs) AS baseline,
       CASE WHEN baseline IS NULL THEN 'unknown'
            WHEN today.runs < baseline / 2 THEN 'low'
            WHEN today.runs > baseline * 2 THEN 'high' ELSE 'normal' END AS flag
FROM volumes today
LEFT JOIN volumes earlier
    ON earlier.operatorUICCode = today.operatorUICCode AND today.day - earlier.day IN (7, 14, 21, 28)
GROUP BY today.operatorUICCode, today.day, today.runs
