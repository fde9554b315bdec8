WITH RECURSIVE items AS (
    SELECT DISTINCT * FROM (SELECT run, unnest(causes).detailedCategoryCode AS code FROM ({{current_events}}))
    WHERE code IS NOT NULL),
subsets AS (
    SELECT run, [code] AS codes FROM items
    UNION ALL
    SELECT run, list_append(codes, code) FROM subsets JOIN items USING (run) WHERE code > codes[-1]),
frequent AS (
    SELECT codes, count(*) AS runs, (SELECT count(DISTINCT run) FROM items) AS baskets
    FROM subsets GROUP BY codes),
rules AS (
    SELECT *, [c FOR c IN codes IF c <> consequent] AS antecedent
    FROM (SELECT *, unnest(codes) AS consequent FROM frequent
          WHERE len(codes) >= 2 AND runs >= 2 AND runs * 200 >= baskets))
SELECT antecedent, consequent, rules.runs, rules.runs / given.runs AS confidence,
       confidence / (alone.runs / alone.baskets) AS lift
FROM rules
JOIN frequent given ON given.codes = antecedent
JOIN frequent alone ON alone.codes = [consequent]
