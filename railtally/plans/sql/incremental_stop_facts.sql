WITH runs AS ({{merged_runs}}), events AS ({{events_of_runs}})
SELECT * FROM ({{stops_of_events}}) WHERE stop_sk IS NOT NULL
