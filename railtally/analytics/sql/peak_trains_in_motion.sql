WITH hourly AS (
    SELECT begins, ends, unnest(range(begins // 3600 * 3600, ends, 3600)) AS hour
    FROM (SELECT min(actual) AS begins, max(actual) AS ends FROM ({{current_events}}) GROUP BY run)
    WHERE begins < ends),
instants AS (
    SELECT hour, instant, count(*) AS active, count(*) FILTER (begins <= instant AND instant < ends) AS moving
    FROM (SELECT DISTINCT hour, greatest(begins, hour) AS instant FROM hourly) JOIN hourly USING (hour)
    GROUP BY ALL)
SELECT make_timestamp(hour * 1000000) AS hour_start, max(active) AS active_runs, max(moving) AS peak_runs,
       make_timestamp(first(instant ORDER BY moving DESC, instant) * 1000000) AS peak_at
FROM instants
GROUP BY hour
