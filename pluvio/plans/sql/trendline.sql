, fit AS (SELECT regr_slope(temperature_moyenne, humidite) AS b, regr_intercept(temperature_moyenne, humidite) AS a,
                 regr_sxx(temperature_moyenne, humidite) AS sxx, regr_count(temperature_moyenne, humidite) AS n
          FROM readings)
SELECT r.obs_id, r.humidite::DOUBLE AS x, r.temperature_moyenne AS y, fit.a + fit.b * r.humidite AS fitted
FROM readings r, fit
WHERE r.humidite IS NOT NULL AND r.temperature_moyenne IS NOT NULL AND fit.n >= 2 AND fit.sxx > 0
