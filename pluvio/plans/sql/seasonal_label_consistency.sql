, counts AS (
    SELECT region, month(observed_at)::INTEGER AS month, count(*) AS n,
           count(*) FILTER (saison = 'saison_des_pluies') AS rainy
    FROM readings WHERE region IS NOT NULL AND saison IS NOT NULL GROUP BY 1, 2
)
SELECT region, month, CASE WHEN 2 * rainy >= n THEN 'saison_des_pluies' ELSE 'saison_sèche' END AS usual_saison,
       n, least(rainy, n - rainy) AS n_disagree
FROM counts
