SELECT feed_id, departure_date, http_status, body
FROM ({{backfill_calendar}})
LEFT JOIN (
    SELECT * FROM feed_responses
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, departure_date ORDER BY fetched_at DESC, fetch_id DESC) = 1)
USING (feed_id, departure_date)
