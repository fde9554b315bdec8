SELECT week_start, trainCategory,
       (row_number() OVER (PARTITION BY week_start, trainCategory
                           ORDER BY late_minutes DESC, trainNumber))::INT AS place,
       trainNumber, runs, late_minutes, worst_delay
FROM (SELECT date_trunc('week', day)::DATE AS week_start, trainCategory, trainNumber, count(*) AS runs,
             (sum(final_delay) FILTER (final_delay > 0))::BIGINT AS late_minutes,
             max(final_delay) AS worst_delay
      FROM ({{dated_runs}})
      WHERE day IS NOT NULL AND final_delay IS NOT NULL
      GROUP BY ALL)
WHERE late_minutes > 0
QUALIFY place <= 10
