WITH runs AS (
    SELECT * FROM final_runs
    WHERE (trainNumber || departureDate || operatorUICCode) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trainNumber, departureDate, operatorUICCode ORDER BY version DESC NULLS LAST) = 1),
standing AS (
    SELECT *, floor(epoch(actualTime))::BIGINT AS actual FROM stop_reports
    WHERE (trainNumber || departureDate || operatorUICCode || event_pos || actualTime) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trainNumber, departureDate, operatorUICCode, event_pos
        ORDER BY received_at DESC, report_id DESC) = 1),
compared AS (
    SELECT trainNumber, departureDate, operatorUICCode, e.actual, s.report_id,
           coalesce(e.stationShortCode = s.stationShortCode AND e.type = s.type, false) AS matches,
           abs(e.actual - s.actual) AS apart,
           e.differenceInMinutes IS NOT DISTINCT FROM s.differenceInMinutes AS delays_agree
    FROM (SELECT * FROM ({{events_of_runs}}) WHERE trainStopping AND actual IS NOT NULL) AS e
    FULL JOIN standing AS s USING (trainNumber, departureDate, operatorUICCode, event_pos))
SELECT trainNumber, departureDate, operatorUICCode, count(is_final) > 0 AS has_final,
       count(actual) AS expected, count(*) FILTER (matches) AS matched,
       count(report_id) FILTER (NOT matches) AS stray,
       count(*) FILTER (matches AND apart = 0) AS same_time,
       count(*) FILTER (matches AND delays_agree) AS same_delay,
       avg(apart) FILTER (matches) AS mean_absolute_error,
       count(*) FILTER (matches) / nullif(count(actual), 0) AS completeness
FROM compared
FULL JOIN (SELECT trainNumber, departureDate, operatorUICCode, true AS is_final FROM runs)
    USING (trainNumber, departureDate, operatorUICCode)
GROUP BY ALL
