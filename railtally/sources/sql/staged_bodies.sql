SELECT * FROM ({{usable_responses}})
QUALIFY row_number() OVER (
    PARTITION BY feed_id, departure_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
