SELECT CASE WHEN json_type(element, 'trainNumber') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(element ->> 'trainNumber' AS BIGINT) END AS trainNumber,
       strftime(departure_date, '%Y') AS year, strftime(departure_date, '%m') AS month,
       count(*) AS runs,
       sum(coalesce(json_array_length(element, 'timeTableRows'), 0))::BIGINT AS events
FROM ({{staged_elements}})
GROUP BY ALL
