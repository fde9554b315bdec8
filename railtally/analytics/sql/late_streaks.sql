SELECT trainNumber, (row_number() OVER (PARTITION BY trainNumber ORDER BY breaks))::INT AS streak_no,
       min(departureDate) AS first_date, max(departureDate) AS last_date, count(*) AS runs,
       sum(final_delay)::BIGINT AS late_minutes, max(final_delay) AS worst_delay
FROM (SELECT *, count(*) FILTER (final_delay <= 5)
                    OVER (PARTITION BY trainNumber ORDER BY departureDate, operatorUICCode) AS breaks
      FROM ({{dated_runs}}))
WHERE final_delay > 5
GROUP BY trainNumber, breaks HAVING count(*) >= 2
