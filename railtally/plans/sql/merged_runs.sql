-- Each run's highest version across both tables; the starting table wins ties.
SELECT * EXCLUDE (is_update),
       CASE WHEN NOT is_update THEN 'kept'
            WHEN bool_and(is_update) OVER same_run THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM (SELECT *, false AS is_update FROM train_runs
      UNION ALL
      SELECT * EXCLUDE (published_at), true FROM run_updates)
WHERE trainNumber IS NOT NULL AND departureDate IS NOT NULL AND operatorUICCode IS NOT NULL
WINDOW same_run AS (PARTITION BY trainNumber, departureDate, operatorUICCode)
QUALIFY row_number() OVER (same_run ORDER BY version DESC NULLS LAST, is_update) = 1
