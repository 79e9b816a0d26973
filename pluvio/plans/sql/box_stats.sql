, rows AS (SELECT region, temperature_moyenne AS x FROM readings WHERE region IS NOT NULL AND temperature_moyenne IS NOT NULL),
q AS (SELECT region, quantile_cont(x, 0.25)::DOUBLE AS q1, quantile_cont(x, 0.5)::DOUBLE AS median,
             quantile_cont(x, 0.75)::DOUBLE AS q3 FROM rows GROUP BY region),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.region, f.q1, f.median, f.q3,
       min(r.x) FILTER (WHERE r.x >= f.lo) AS lower_whisker,
       max(r.x) FILTER (WHERE r.x <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE r.x < f.lo OR r.x > f.hi) AS n_outliers
FROM f JOIN rows r USING (region)
GROUP BY f.region, f.q1, f.median, f.q3
