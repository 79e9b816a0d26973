, q AS (SELECT variable, quantile_cont(x, 0.25)::DOUBLE AS q1, quantile_cont(x, 0.75)::DOUBLE AS q3
        FROM measures GROUP BY variable),
c AS (
    SELECT q.variable, q.q1, q.q3, q.q3 - q.q1 AS iqr, q.q1 - 1.5 * (q.q3 - q.q1) AS lower,
           q.q3 + 1.5 * (q.q3 - q.q1) AS upper,
           count(*) FILTER (WHERE m.x < q.q1 - 1.5 * (q.q3 - q.q1) OR m.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers,
           count(*) AS n_all
    FROM q JOIN measures m USING (variable)
    GROUP BY q.variable, q.q1, q.q3
)
SELECT variable, q1, q3, iqr, lower, upper, n_outliers, 100.0 * n_outliers / n_all AS pct FROM c
