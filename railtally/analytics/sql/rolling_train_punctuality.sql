SELECT DISTINCT trainNumber, day,
       count(final_delay) OVER short AS measured_7, avg(final_delay) OVER short AS mean_delay_7,
       count(final_delay) OVER long AS measured_28, avg(final_delay) OVER long AS mean_delay_28,
       avg((final_delay <= 5)::INT) OVER long AS punctual_share_28
FROM ({{dated_runs}})
WHERE day IS NOT NULL
WINDOW short AS (PARTITION BY trainNumber ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING),
       long AS (PARTITION BY trainNumber ORDER BY day RANGE INTERVAL 27 DAYS PRECEDING)
