WITH routes AS (
    SELECT DISTINCT list_sort(list_distinct([e.stationShortCode FOR e IN timeTableRows])) AS route
    FROM train_runs WHERE len(route) >= 3)
SELECT a.route AS route_a, b.route AS route_b, len(list_intersect(a.route, b.route))::INT AS shared,
       shared / (len(a.route) + len(b.route) - shared) AS similarity
FROM routes a JOIN routes b ON a.route < b.route
WHERE shared * 5 >= (len(a.route) + len(b.route) - shared) * 4
