-- Current runs with their readable date and their final delay.
SELECT *,
       CASE WHEN regexp_full_match(departureDate, '\d{4}-\d\d-\d\d')
            THEN try_cast(departureDate AS DATE) END AS day,
       CASE WHEN timeTableRows[-1].type = 'ARRIVAL'
            THEN timeTableRows[-1].differenceInMinutes END AS final_delay
FROM ({{current_runs}})
