WITH judged AS (
    SELECT trainNumber, departureDate, operatorUICCode, version,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN rank() OVER contest > 1 THEN 'superseded'
                WHEN row_number() OVER contest > 1 THEN 'repeat' END AS loss
    FROM (
        SELECT *, CASE WHEN (trainNumber || departureDate || operatorUICCode) IS NULL THEN 'null_key'
                       WHEN operatorShortCode IS NULL THEN 'null_operator_code'
                       WHEN timetableType NOT IN ('ADHOC', 'REGULAR') THEN 'bad_timetable_type' END AS fault
        FROM train_runs)
    WINDOW contest AS (
        PARTITION BY trainNumber, departureDate, operatorUICCode, fault ORDER BY version DESC NULLS LAST))
SELECT * EXCLUDE (loss),
       CASE WHEN loss IS NOT NULL THEN loss
            WHEN regexp_full_match(departureDate, '\d{4}-\d\d-\d\d')
                 AND try_cast(departureDate AS DATE) IS NOT NULL THEN 'accepted'
            WHEN count(*) OVER (PARTITION BY loss, trainNumber || departureDate || operatorUICCode) > 1
                 THEN 'key_clash'
            ELSE 'accepted' END AS verdict
FROM judged
