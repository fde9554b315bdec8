WITH mentions AS (
    SELECT departureDate, unnest(causes).thirdCategoryCode AS code FROM ({{current_events}})),
covered AS (
    SELECT *, (SELECT max(cause_id) FROM cause_codes
               WHERE thirdCategoryCode = code AND validFrom <= departureDate
                 AND (validTo IS NULL OR validTo >= departureDate)) AS cause_id,
           EXISTS (SELECT 1 FROM cause_codes WHERE thirdCategoryCode = code) AS listed
    FROM mentions WHERE code IS NOT NULL)
SELECT code AS thirdCategoryCode,
       CASE WHEN cause_id IS NOT NULL THEN 'valid'
            WHEN listed THEN 'out_of_period' ELSE 'unlisted' END AS status,
       cause_id, count(*) AS mentions, min(departureDate) AS first_date, max(departureDate) AS last_date
FROM covered
GROUP BY ALL
