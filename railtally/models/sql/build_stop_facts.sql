WITH events AS ({{all_events}})
SELECT * FROM ({{stops_of_events}})
