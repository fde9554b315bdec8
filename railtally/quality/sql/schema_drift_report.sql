WITH elements AS ({{staged_elements}}),
objects AS (
    SELECT *, count(*) OVER (PARTITION BY object_kind) AS all_objects
    FROM (SELECT 'run' AS object_kind, departure_date, element FROM elements
          UNION ALL
          SELECT 'event', departure_date, unnest(json_extract(element, '$.timeTableRows[*]'))
          FROM elements)
    WHERE json_type(element) = 'OBJECT')
SELECT object_kind, field_name,
       list_contains(json_keys({{run_structure}}, if(object_kind = 'run', '$', '$.timeTableRows[0]')),
                     field_name) AS declared,
       count(*) AS objects, count(*) / any_value(all_objects) AS share,
       min(departure_date) AS first_date, max(departure_date) AS last_date
FROM (SELECT * EXCLUDE (element), unnest(list_distinct(json_keys(element))) AS field_name FROM objects)
GROUP BY object_kind, field_name
