SELECT stationShortCode, window_start, count(*) AS reports,
       count(*) FILTER (differenceInMinutes > 5) AS late,
       avg(differenceInMinutes) AS mean_delay, max(differenceInMinutes) AS max_delay
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, actualTime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM (SELECT DISTINCT * FROM stop_reports))
WHERE stationShortCode IS NOT NULL AND actualTime IS NOT NULL AND differenceInMinutes IS NOT NULL
GROUP BY ALL
