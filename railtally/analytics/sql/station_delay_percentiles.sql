SELECT stationShortCode, type, events, delays[1] AS min_delay,
       delays[(events * 50 + 99) // 100] AS p50, delays[(events * 90 + 99) // 100] AS p90,
       delays[(events * 99 + 99) // 100] AS p99, delays[-1] AS max_delay
FROM (SELECT stationShortCode, type, count(*) AS events,
             list_sort(array_agg(differenceInMinutes)) AS delays
      FROM ({{current_events}})
      WHERE type IN ('ARRIVAL', 'DEPARTURE')
        AND stationShortCode IS NOT NULL AND differenceInMinutes IS NOT NULL
      GROUP BY ALL)
