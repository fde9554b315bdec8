WITH fields AS (
    SELECT unnest(json_keys({{run_structure}}, '$.timeTableRows[0]')) AS field_name),
cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM ({{all_events}}))
    UNPIVOT INCLUDE NULLS (cell FOR found IN (COLUMNS(*))))
SELECT field_name, count(found) AS events, count(found) - count(cell) AS nulls,
       count(*) FILTER (cell = '') AS empties, count(DISTINCT cell) AS distinct_values
FROM fields LEFT JOIN cells ON found = field_name
WHERE field_name NOT IN ('causes', 'trainReady')
GROUP BY field_name
