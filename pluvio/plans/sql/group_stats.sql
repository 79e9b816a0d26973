SELECT 'region' AS dimension, region AS level, variable, count(x) AS n, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min, max(x) AS max
FROM measures WHERE region IS NOT NULL GROUP BY region, variable
UNION ALL
SELECT 'saison', saison, variable, count(x), avg(x), stddev_samp(x), min(x), max(x)
FROM measures WHERE saison IS NOT NULL GROUP BY saison, variable
