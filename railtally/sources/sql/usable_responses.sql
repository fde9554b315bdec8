SELECT DISTINCT * FROM feed_responses
WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
