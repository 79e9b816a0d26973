, q AS (SELECT variable, quantile_cont(x, 0.25)::DOUBLE AS q1, quantile_cont(x, 0.75)::DOUBLE AS q3
        FROM measures GROUP BY variable)
SELECT q.variable, q.q1, q.q3,
       count(*) FILTER (WHERE m.x < q.q1 - 1.5 * (q.q3 - q.q1) OR m.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN measures m USING (variable)
GROUP BY q.variable, q.q1, q.q3
