SELECT trainNumber, departureDate, operatorUICCode,
       coalesce([e.differenceInMinutes FOR e IN timeTableRows[:len(timeTableRows) // 2]
                 IF e.differenceInMinutes IS NOT NULL][-1], 0) AS halfway_delay,
       final_delay, final_delay > 5 AS late
FROM ({{dated_runs}})
WHERE final_delay IS NOT NULL
