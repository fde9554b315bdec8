WITH events AS ({{current_events}})
SELECT * FROM ({{legs_of_events}})
