SELECT departureDate, trainCategory, count(*) AS runs,
       count(*) FILTER (wholly) AS wholly_cancelled,
       count(*) FILTER (NOT wholly AND flagged > 0) AS partly_cancelled,
       (wholly_cancelled + partly_cancelled) / runs AS affected_share,
       coalesce(sum(lost), 0)::BIGINT AS lost_departures
FROM (SELECT *, len([e FOR e IN timeTableRows IF e.cancelled]) AS flagged,
             (cancelled OR (flagged > 0 AND flagged = len(timeTableRows))) IS TRUE AS wholly,
             len([e FOR e IN timeTableRows
                  IF e.type = 'DEPARTURE' AND e.commercialStop AND (e.cancelled OR cancelled)]) AS lost
      FROM ({{current_runs}}))
GROUP BY departureDate, trainCategory
