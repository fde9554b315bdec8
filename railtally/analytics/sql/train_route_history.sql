WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trainNumber ORDER BY departureDate, operatorUICCode) AS n,
           row_number() OVER (PARTITION BY trainNumber, route, trainCategory, operatorUICCode
                              ORDER BY departureDate) AS n_alike
    FROM ({{run_routes}}))
SELECT trainNumber, (row_number() OVER in_order)::INT AS period_no, route, trainCategory,
       operatorUICCode, min(departureDate) AS valid_from,
       lead(min(departureDate)) OVER in_order AS valid_to, count(*) AS runs
FROM numbered
GROUP BY trainNumber, route, trainCategory, operatorUICCode, n - n_alike
WINDOW in_order AS (PARTITION BY trainNumber ORDER BY min(n))
