WITH events AS ({{current_events}})
SELECT d.trainNumber, d.departureDate, d.operatorUICCode,
       d.differenceInMinutes AS departure_delay, a.differenceInMinutes AS arrival_delay,
       arrival_delay - departure_delay AS delay_change,
       (d.run_cancelled OR d.cancelled OR a.cancelled) IS TRUE AS cancelled
FROM ({{corridor_trip_ends}})
