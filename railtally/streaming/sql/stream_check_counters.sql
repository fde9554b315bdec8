SELECT date_trunc('hour', published_at) AS hour_start, count(*) AS received,
       count(*) FILTER ((trainNumber || departureDate || operatorUICCode) IS NULL) AS null_key,
       count(*) FILTER (operatorShortCode IS NULL) AS null_operator_code,
       count(*) FILTER (timetableType NOT IN ('ADHOC', 'REGULAR')) AS bad_timetable_type,
       count(*) - count(DISTINCT (trainNumber, departureDate, operatorUICCode, version)) AS repeats,
       null_key + null_operator_code + bad_timetable_type + repeats = 0 AS passed
FROM run_updates
GROUP BY hour_start
