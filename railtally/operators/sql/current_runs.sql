SELECT * FROM train_runs
WHERE trainNumber IS NOT NULL AND departureDate IS NOT NULL AND operatorUICCode IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trainNumber, departureDate, operatorUICCode ORDER BY version DESC NULLS LAST) = 1
