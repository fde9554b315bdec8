WITH runs AS ({{merged_runs}}),
events AS ({{events_of_runs}}),
stops AS ({{incremental_stop_facts}}),
trains AS ({{trains_of_events}})
SELECT * FROM ({{timeliness_of_stops}})
