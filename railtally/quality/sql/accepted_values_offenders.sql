SELECT timetableType, count(*) AS n_records,
       min(departureDate) AS first_date, max(departureDate) AS last_date
FROM train_runs
WHERE timetableType NOT IN ('ADHOC', 'REGULAR')
GROUP BY timetableType
