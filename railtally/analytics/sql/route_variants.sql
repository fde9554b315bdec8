SELECT *, runs / sum(runs) OVER (PARTITION BY origin, terminus) AS share,
       (rank() OVER (PARTITION BY origin, terminus ORDER BY runs DESC))::INT AS place
FROM (SELECT stations, stations[1] AS origin, stations[-1] AS terminus,
             count(*) AS runs, count(DISTINCT trainNumber) AS trains
      FROM ({{run_routes}})
      WHERE len(stations) >= 2 AND list_count(stations) = len(stations)
      GROUP BY stations)
