SELECT md5(trainNumber || departureDate || operatorUICCode) AS route_sk, count(*) AS n_records,
       count(DISTINCT version) AS versions,
       min(version) AS lowest_version, max(version) AS highest_version
FROM train_runs
WHERE route_sk IS NOT NULL
GROUP BY route_sk HAVING count(*) > 1
