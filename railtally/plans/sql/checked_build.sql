WITH tables(table_name, layer, row_count) AS (VALUES
    ('bronze', 1, (SELECT count(*) FROM train_runs)),
    ('d_train', 2, (SELECT count(*) FROM ({{build_train_dimension}}))),
    ('f_stop', 2, (SELECT count(*) FROM ({{build_stop_facts}}))),
    ('gold', 3, (SELECT count(*) FROM ({{build_corridor_timeliness}})))),
checked AS (
    SELECT table_name, layer, row_count, count(*) FILTER (NOT passed) AS failed
    FROM tables JOIN ({{check_suite}}) USING (table_name) GROUP BY ALL)
SELECT table_name,
       CASE WHEN blocked THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(blocked, NULL, row_count) AS row_count,
       if(blocked, NULL, failed) AS failed_checks
FROM (SELECT *, layer > (SELECT min(layer) FROM checked WHERE failed > 0) AS blocked FROM checked)
