SELECT stationShortCode, period, events, delays[(events * 50 + 99) // 100] AS p50,
       delays[(events * 90 + 99) // 100] AS p90, delays[(events * 99 + 99) // 100] AS p99
FROM (SELECT stationShortCode, departureDate[:7] AS period, count(*) AS events,
             list_sort(array_agg(actual - scheduled)) AS delays
      FROM ({{all_events}})
      WHERE type = 'ARRIVAL' AND stationShortCode IS NOT NULL AND departureDate IS NOT NULL
        AND actual - scheduled IS NOT NULL
      GROUP BY stationShortCode, ROLLUP (period))
