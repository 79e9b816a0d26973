SELECT region, quantile_cont(temperature_moyenne, 0.5)::DOUBLE AS median,
       stddev_samp(temperature_moyenne) AS std, min(temperature_moyenne) AS min,
       max(temperature_moyenne) AS max
FROM readings WHERE region IS NOT NULL GROUP BY region
