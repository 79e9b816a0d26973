SELECT regr_count(temperature_moyenne, humidite) AS n,
       CASE WHEN regr_sxx(temperature_moyenne, humidite) > 0 AND regr_syy(temperature_moyenne, humidite) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(temperature_moyenne, humidite)
                 / sqrt(regr_sxx(temperature_moyenne, humidite) * regr_syy(temperature_moyenne, humidite)))) END AS r
FROM readings
