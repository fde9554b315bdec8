WITH latest AS (
    SELECT * FROM feed_responses
    WHERE fetch_id IN (SELECT fetch_id FROM ({{validate_feed_responses}}) WHERE verdict IN ('ok', 'empty'))
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, departure_date ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT feed_id, departure_date, fetch_id,
       md5(run.trainNumber || run.departureDate || run.operatorUICCode) AS route_sk, run.version,
       coalesce(len(run.timeTableRows), 0)::INT AS event_count
FROM (SELECT * EXCLUDE (body), json_transform(unnest(json_extract(body, '$[*]')), {{run_structure}}) AS run
      FROM latest)
