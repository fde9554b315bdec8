WITH runs AS ({{current_runs}})
SELECT * FROM ({{events_of_runs}})
