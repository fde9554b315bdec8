SELECT trainNumber, departureDate, operatorUICCode, version, published_at AS silent_from,
       lead(published_at) OVER (PARTITION BY trainNumber, departureDate, operatorUICCode
                                ORDER BY published_at, version NULLS FIRST) AS heard_again_at
FROM (SELECT DISTINCT * EXCLUDE (timeTableRows) FROM run_updates)
WHERE (trainNumber || departureDate || operatorUICCode) IS NOT NULL
QUALIFY runningCurrently
    AND coalesce(heard_again_at, (SELECT max(published_at) FROM run_updates)) > silent_from + INTERVAL 1 HOUR
