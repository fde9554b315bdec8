WITH late AS (
    SELECT *, actualTime > lag(actualTime) OVER (PARTITION BY stationShortCode ORDER BY actualTime)
                           + INTERVAL 30 MINUTES AS after_gap
    FROM (SELECT DISTINCT * FROM stop_reports)
    WHERE stationShortCode IS NOT NULL AND actualTime IS NOT NULL AND differenceInMinutes > 5)
SELECT stationShortCode, min(actualTime) AS started_at, max(actualTime) AS ended_at, count(*) AS reports,
       count(DISTINCT trainNumber) AS trains, max(differenceInMinutes) AS max_delay
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY stationShortCode ORDER BY actualTime) AS gaps
      FROM late)
GROUP BY stationShortCode, gaps
