SELECT variable, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25)::DOUBLE AS q25, quantile_cont(x, 0.5)::DOUBLE AS median,
       quantile_cont(x, 0.75)::DOUBLE AS q75, max(x) AS max
FROM measures
GROUP BY variable
