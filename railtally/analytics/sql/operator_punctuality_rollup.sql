SELECT (3 - bit_count(grouping(operatorUICCode, trainCategory, month)))::INT AS depth,
       operatorUICCode, trainCategory, month, count(*) AS runs, count(final_delay) AS measured,
       count(*) FILTER (final_delay <= 5) AS punctual,
       punctual / nullif(measured, 0) AS punctual_share, avg(final_delay) AS mean_final_delay
FROM (SELECT *, departureDate[:7] AS month FROM ({{dated_runs}}))
GROUP BY ROLLUP (operatorUICCode, trainCategory, month)
