WITH runs AS ({{merged_runs}})
SELECT * FROM ({{runs_as_text}})
