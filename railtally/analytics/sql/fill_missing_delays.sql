WITH events AS ({{current_events}}),
known AS (
    SELECT run, event_pos AS place, differenceInMinutes AS delay FROM events WHERE delay IS NOT NULL)
SELECT trainNumber, departureDate, operatorUICCode, event_pos, stationShortCode,
       coalesce(a.delay + (b.delay - a.delay) * (event_pos - a.place) / (b.place - a.place),
                a.delay, b.delay) AS filled_delay,
       CASE WHEN a.delay IS NULL AND b.delay IS NULL THEN 'none'
            WHEN a.delay IS NULL THEN 'later'
            WHEN b.delay IS NULL THEN 'earlier' ELSE 'between' END AS basis
FROM events
ASOF LEFT JOIN known a ON a.run = events.run AND event_pos > a.place
ASOF LEFT JOIN known b ON b.run = events.run AND event_pos < b.place
WHERE differenceInMinutes IS NULL AND cancelled IS NOT TRUE
