, pairs AS (
    SELECT a.region, a.variable AS var1, b.variable AS var2, a.x AS x, b.x AS y
    FROM measures a JOIN measures b USING (obs_id) WHERE a.pos < b.pos AND a.region IS NOT NULL
)
SELECT region, var1, var2, regr_count(y, x) AS n,
       CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
FROM pairs GROUP BY region, var1, var2
