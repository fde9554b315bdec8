WITH dates AS (
    SELECT trainNumber, day, coalesce(bool_or(timetableType = 'REGULAR'), false) AS regular
    FROM ({{dated_runs}}) WHERE day IS NOT NULL GROUP BY ALL),
span AS (
    SELECT trainNumber, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM dates GROUP BY trainNumber),
marked AS (
    SELECT trainNumber, day, regular IS NOT NULL AS ran,
           count(*) FILTER (regular) OVER alike >= 2
               AND 2 * count(*) FILTER (regular) OVER alike > count(*) OVER alike AS usual
    FROM span LEFT JOIN dates USING (trainNumber, day)
    WINDOW alike AS (PARTITION BY trainNumber, isodow(day)))
SELECT trainNumber, min(day) AS first_date, max(day) AS last_date, count(*) FILTER (ran) AS days,
       coalesce(list_sort(list(DISTINCT isodow(day)::INT) FILTER (usual)), []) AS weekdays,
       coalesce(list(day::VARCHAR ORDER BY day) FILTER (usual AND NOT ran), []) AS missing_dates,
       coalesce(list(day::VARCHAR ORDER BY day) FILTER (ran AND NOT usual), []) AS extra_dates
FROM marked GROUP BY trainNumber
