SELECT variable AS feature, 'numeric' AS kind, min(x) AS min, max(x) AS max, avg(x) AS mean,
       NULL::VARCHAR[] AS levels
FROM measures GROUP BY variable
UNION ALL
SELECT 'region', 'categorical', NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       list_sort(list_distinct(list(region))) FROM readings
UNION ALL
SELECT 'saison', 'categorical', NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       list_sort(list_distinct(list(saison))) FROM readings
