WITH visits AS MATERIALIZED (
    SELECT stationShortCode, arrival.commercialTrack, arrival.actual_at::DATE AS day,
           arrival.actual AS begins, departure.actual AS ends,
           row_number() OVER (ORDER BY arrival.actual) AS n
    FROM ({{current_visits}})
    WHERE arrival.commercialTrack <> '' AND arrival.actual < departure.actual)
SELECT a.stationShortCode, a.commercialTrack, a.day, count(DISTINCT a.n) AS visits,
       count(DISTINCT a.n) FILTER (b.n <> a.n) AS conflicted_visits,
       count(*) FILTER (b.n < a.n) AS conflict_pairs
FROM visits a
JOIN visits b ON a.stationShortCode = b.stationShortCode AND a.commercialTrack = b.commercialTrack
             AND a.begins < b.ends AND b.begins < a.ends
GROUP BY ALL
