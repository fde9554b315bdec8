SELECT operatorUICCode, trainReady.source AS ready_source, count(*) AS departures,
       avg(scheduled - ready) AS mean_lead_seconds, count(*) FILTER (ready > scheduled) AS ready_late,
       count(*) FILTER (differenceInMinutes > 5) AS left_late,
       count(*) FILTER (differenceInMinutes > 5 AND ready <= scheduled) AS left_late_though_ready
FROM ({{current_events}})
WHERE type = 'DEPARTURE' AND trainReady.accepted AND scheduled IS NOT NULL AND ready IS NOT NULL
GROUP BY ALL
