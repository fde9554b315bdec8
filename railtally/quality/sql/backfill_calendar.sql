WITH calendar AS (
    SELECT feed_id,
           unnest((SELECT generate_series(min(departure_date), max(departure_date), INTERVAL 1 DAY)
                   FROM feed_responses))::DATE AS departure_date
    FROM (SELECT DISTINCT feed_id FROM feed_responses))
SELECT feed_id, departure_date, strftime(departure_date, '%Y') AS year,
       strftime(departure_date, '%m') AS month, count(DISTINCT asked.fetch_id) AS attempts,
       CASE WHEN count(staged.fetch_id) > 0 THEN 'staged'
            WHEN attempts > 0 THEN 'failed' ELSE 'missing' END AS state
FROM calendar
LEFT JOIN feed_responses asked USING (feed_id, departure_date)
LEFT JOIN ({{staged_bodies}}) staged USING (feed_id, departure_date)
GROUP BY feed_id, departure_date
