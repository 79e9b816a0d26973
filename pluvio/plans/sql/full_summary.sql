, stats AS (
    SELECT variable, count(x) AS n, avg(x) AS mean, quantile_cont(x, 0.5)::DOUBLE AS median,
           stddev_samp(x) AS std, var_samp(x) AS variance, min(x) AS min, max(x) AS max,
           quantile_cont(x, 0.25)::DOUBLE AS q1, quantile_cont(x, 0.75)::DOUBLE AS q3,
           skewness(x) AS sk, kurtosis(x) AS ku
    FROM measures GROUP BY variable
)
SELECT variable, n, mean, median, std, variance, min, max, max - min AS range, q1, q3, q3 - q1 AS iqr,
       CASE WHEN n >= 3 AND min = max THEN 0.0 WHEN n >= 3 THEN sk END AS skewness,
       CASE WHEN n >= 4 AND min = max THEN 0.0 WHEN n >= 4 THEN ku END AS kurtosis,
       CASE WHEN mean <> 0 THEN 100.0 * std / mean END AS cv
FROM stats
