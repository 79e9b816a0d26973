, levels AS (
    SELECT DISTINCT 'region' AS feature, region AS level FROM readings WHERE region IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'saison', saison FROM readings WHERE saison IS NOT NULL
)
SELECT feature, level, (row_number() OVER (PARTITION BY feature ORDER BY level) - 1)::INTEGER AS code FROM levels
