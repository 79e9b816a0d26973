, means AS (SELECT variable, region, avg(x) AS value FROM measures WHERE region IS NOT NULL
            GROUP BY variable, region HAVING count(x) > 0),
ranked AS (
    SELECT variable, region, value,
           row_number() OVER (PARTITION BY variable ORDER BY value DESC, region) AS hi_rank,
           row_number() OVER (PARTITION BY variable ORDER BY value ASC, region) AS lo_rank
    FROM means
)
SELECT variable, 'highest' AS "end", region, value FROM ranked WHERE hi_rank = 1
UNION ALL
SELECT variable, 'lowest', region, value FROM ranked WHERE lo_rank = 1
