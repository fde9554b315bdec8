-- One row per event of `runs`, with its times as timestamps and as whole seconds.
SELECT * EXCLUDE (event, times), unnest(event),
       times[1] AS scheduled_at, times[2] AS actual_at,
       floor(epoch(times[1]))::BIGINT AS scheduled,
       floor(epoch(times[2]))::BIGINT AS actual,
       floor(epoch(times[3]))::BIGINT AS ready
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(
                 t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
             THEN make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ))) END
        FOR t IN [event.scheduledTime, event.actualTime, event.trainReady.timestamp]] AS times
    FROM (
        SELECT * EXCLUDE (timeTableRows, cancelled), cancelled AS run_cancelled,
               md5(trainNumber || departureDate || operatorUICCode) AS route_sk,
               (generate_subscripts(timeTableRows, 1) - 1)::INT AS event_pos,
               unnest(timeTableRows) AS event
        FROM (SELECT *, (trainNumber, departureDate, operatorUICCode, version)::VARCHAR AS run FROM runs)))
