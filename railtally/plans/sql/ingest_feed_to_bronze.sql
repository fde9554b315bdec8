WITH runs AS ({{staged_runs}})
SELECT md5(trainNumber || departureDate || operatorUICCode) AS route_sk, * FROM ({{runs_as_text}})
