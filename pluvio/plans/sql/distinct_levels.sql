, levels AS (
    SELECT DISTINCT 'region' AS dimension, region AS level FROM readings
    UNION ALL
    SELECT DISTINCT 'saison', saison FROM readings
)
SELECT dimension, level, count(*) OVER (PARTITION BY dimension) AS n_levels FROM levels
