SELECT unnest(list_where(
           ['route_sk', 'trainNumber', 'operatorUICCode', 'operatorShortCode'],
           [(trainNumber || departureDate || operatorUICCode) IS NULL, trainNumber IS NULL,
            operatorUICCode IS NULL, operatorShortCode IS NULL])) AS column_name,
       trainNumber, departureDate, operatorUICCode, operatorShortCode, version
FROM train_runs
