SELECT stationShortCode,
       [coalesce(avg(late) FILTER (band = 0), avg(late)), coalesce(avg(late) FILTER (band = 1), avg(late)),
        coalesce(avg(late) FILTER (band = 2), avg(late)), coalesce(avg(late) FILTER (band = 3), avg(late)),
        coalesce(avg(late) FILTER (band = 4), avg(late)), coalesce(avg(late) FILTER (band = 5), avg(late))
       ] AS profile
FROM (SELECT *, hour(scheduled_at) // 4 AS band, (differenceInMinutes > 5)::DOUBLE AS late
      FROM ({{current_events}}))
WHERE type = 'ARRIVAL' AND stationShortCode IS NOT NULL AND band IS NOT NULL AND late IS NOT NULL
GROUP BY stationShortCode HAVING count(*) >= 30
