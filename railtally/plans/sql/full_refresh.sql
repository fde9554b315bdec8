WITH runs AS ({{staged_runs}}),
events AS ({{events_of_runs}}),
stops AS ({{stops_of_events}}),
trains AS ({{trains_of_events}})
SELECT * FROM ({{timeliness_of_stops}})
WHERE (SELECT bool_and(passed) FROM ({{checks_of_runs}}) WHERE table_name <> 'gold')
