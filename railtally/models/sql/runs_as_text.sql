-- `runs` with the event list as JSON text without null fields.
SELECT * REPLACE (
    regexp_replace(regexp_replace(to_json(timeTableRows)::VARCHAR,
        ',"\w+":null', '', 'g'), '"\w+":null,?', '', 'g') AS timeTableRows)
FROM runs
