SELECT stationShortCode, stationUICCode,
       CASE WHEN stationShortCode IS NULL THEN 'missing_code'
            WHEN stationShortCode IN (SELECT stationShortCode FROM stations) THEN 'id_mismatch'
            ELSE 'unknown_code' END AS problem,
       events, trains,
       (SELECT min(stationShortCode) FROM stations
        WHERE stations.stationUICCode = named.stationUICCode) AS suggested_code
FROM (SELECT stationShortCode, stationUICCode, count(*) AS events, count(DISTINCT trainNumber) AS trains
      FROM ({{all_events}}) ANTI JOIN stations USING (stationShortCode, stationUICCode)
      GROUP BY ALL) named
