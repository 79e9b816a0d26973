, pairs AS (
    SELECT a.variable AS var1, b.variable AS var2, a.pos AS p1, b.pos AS p2, a.x AS x, b.x AS y
    FROM measures a JOIN measures b USING (obs_id) WHERE a.pos < b.pos
), r AS (
    SELECT var1, var2, p1, p2,
           CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
                THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
    FROM pairs GROUP BY var1, var2, p1, p2
)
SELECT (row_number() OVER (ORDER BY abs(r) DESC, p1, p2))::INTEGER AS rank, var1, var2, r
FROM r WHERE r IS NOT NULL
