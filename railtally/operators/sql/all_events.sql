WITH runs AS (SELECT * FROM train_runs)
SELECT * FROM ({{events_of_runs}})
