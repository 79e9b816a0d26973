, stats AS (
    SELECT variable, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
           quantile_cont(x, 0.25)::DOUBLE AS q25, quantile_cont(x, 0.5)::DOUBLE AS median,
           quantile_cont(x, 0.75)::DOUBLE AS q75, max(x) AS max,
           count(x)::DOUBLE AS n, var_pop(x) AS m2,
           avg(x * x * x) AS e3, avg(x * x) AS e2, avg(x * x * x * x) AS e4
    FROM measures GROUP BY variable
), shaped AS (
    SELECT *,
        CASE WHEN n >= 3 AND min = max THEN 0.0
             WHEN n >= 3 THEN skewness_pop END AS skewness,
        CASE WHEN n >= 4 AND min = max THEN 0.0
             WHEN n >= 4 THEN kurtosis_adj END AS kurtosis
    FROM (
        SELECT s.*, sk.skewness_pop, sk.kurtosis_adj FROM stats s
        JOIN (SELECT variable, skewness(x) AS skewness_pop, kurtosis(x) AS kurtosis_adj
              FROM measures GROUP BY variable) sk USING (variable)
    )
)
SELECT variable, count, mean, std, min, q25, median, q75, max, skewness, kurtosis FROM shaped
