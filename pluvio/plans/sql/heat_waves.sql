, days AS MATERIALIZED (
    SELECT region, observed_at::DATE AS day, avg(temperature_moyenne) AS t
    FROM readings WHERE region IS NOT NULL AND temperature_moyenne IS NOT NULL GROUP BY 1, 2
), hot AS (
    SELECT region, day, t, threshold,
           day - row_number() OVER (PARTITION BY region ORDER BY day)::INTEGER AS run
    FROM days JOIN (SELECT region, quantile_cont(t, 0.9) AS threshold FROM days GROUP BY 1) USING (region)
    WHERE t > threshold
)
SELECT region, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       avg(t) AS temp_mean, max(t) AS temp_max, any_value(threshold) AS threshold
FROM hot GROUP BY region, run HAVING count(*) >= 3
