SELECT feed_id, departure_date, fetch_id, unnest(json_extract(body, '$[*]')) AS element
FROM ({{staged_bodies}})
