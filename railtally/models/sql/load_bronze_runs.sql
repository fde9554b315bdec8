WITH runs AS (SELECT * FROM train_runs)
SELECT md5(trainNumber || departureDate || operatorUICCode) AS route_sk, * FROM ({{runs_as_text}})
