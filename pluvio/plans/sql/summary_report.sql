, stats AS (
    SELECT variable, count(x)::DOUBLE AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
           quantile_cont(x, 0.25)::DOUBLE AS q25, quantile_cont(x, 0.5)::DOUBLE AS median,
           quantile_cont(x, 0.75)::DOUBLE AS q75, max(x) AS max
    FROM measures GROUP BY variable
), described AS (
    SELECT * FROM stats
    UNPIVOT INCLUDE NULLS (value FOR statistic IN (count, mean, std, min, q25, median, q75, max))
), pairs AS (
    SELECT a.variable AS var1, b.variable AS var2, a.x AS x, b.x AS y
    FROM measures a JOIN measures b USING (obs_id)
), corr AS (
    SELECT var1, var2,
           CASE WHEN var1 = var2 THEN (CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 THEN 1.0 END)
                WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
                THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
    FROM pairs GROUP BY var1, var2
), means AS (
    SELECT 'region=' || region AS item, variable, avg(x) AS value FROM measures WHERE region IS NOT NULL
    GROUP BY region, variable
    UNION ALL
    SELECT 'saison=' || saison, variable, avg(x) FROM measures WHERE saison IS NOT NULL GROUP BY saison, variable
)
SELECT 'shape' AS section, NULL::VARCHAR AS item, NULL::VARCHAR AS variable, 'rows' AS statistic,
       count(*)::DOUBLE AS value FROM readings
UNION ALL SELECT 'shape', NULL, NULL, 'columns', 6.0
UNION ALL SELECT 'describe', NULL, variable, statistic, round_even(value * 100, 0) / 100 FROM described
UNION ALL SELECT 'correlation', var1, var2, 'r', round_even(r * 1000, 0) / 1000 FROM corr
UNION ALL SELECT 'group_means', item, variable, 'mean', round_even(value * 100, 0) / 100 FROM means
