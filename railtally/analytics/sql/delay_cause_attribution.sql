WITH gains AS (
    SELECT causes, coalesce(len(causes), 0) AS n,
           differenceInMinutes - lag(differenceInMinutes, 1, 0) OVER (PARTITION BY run ORDER BY event_pos) AS gain
    FROM ({{current_events}})
    WHERE differenceInMinutes IS NOT NULL QUALIFY gain > 0)
SELECT explained, cause.categoryCode, cause.detailedCategoryCode, count(*) AS mentions,
       sum(portion) AS minutes, sum(portion) / (SELECT sum(gain) FROM gains) AS share
FROM (SELECT true AS explained, unnest(causes) AS cause, gain / n AS portion FROM gains WHERE n > 0
      UNION ALL
      SELECT false, NULL, gain FROM gains WHERE n = 0)
GROUP BY 1, 2, 3
