, wide AS (SELECT obs_id, humidite::DOUBLE AS h, precipitations::DOUBLE AS p, vitesse_vent::DOUBLE AS v,
                  temperature_moyenne AS t FROM readings),
pairs AS (
    SELECT a.variable AS var1, b.variable AS var2, a.pos AS p1, b.pos AS p2, a.x AS x, b.x AS y
    FROM measures a JOIN measures b USING (obs_id)
)
SELECT var1, var2, regr_count(y, x) AS n,
       CASE WHEN var1 = var2 THEN (CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 THEN 1.0 END)
            WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
FROM pairs GROUP BY var1, var2
