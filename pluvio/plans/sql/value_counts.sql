, counts AS (
    SELECT 'region' AS dimension, region AS level, count(*) AS n FROM readings WHERE region IS NOT NULL GROUP BY region
    UNION ALL
    SELECT 'saison', saison, count(*) FROM readings WHERE saison IS NOT NULL GROUP BY saison
)
SELECT dimension, level, n, n / sum(n) OVER (PARTITION BY dimension) AS share FROM counts
