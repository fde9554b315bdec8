SELECT feed_id, departure_date, strftime(departure_date, '%Y') AS year,
       strftime(departure_date, '%m') AS month, fetch_id,
       json_array_length(body)::BIGINT AS run_count
FROM ({{staged_bodies}})
