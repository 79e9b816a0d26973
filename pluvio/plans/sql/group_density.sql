, rows AS (SELECT saison, temperature_moyenne AS x FROM readings WHERE saison IS NOT NULL AND temperature_moyenne IS NOT NULL),
st AS (SELECT saison, count(x) AS n, stddev_samp(x) AS sd,
              (quantile_cont(x, 0.75) - quantile_cont(x, 0.25))::DOUBLE AS iqr, min(x) AS mn, max(x) AS mx
       FROM rows GROUP BY saison),
p AS (SELECT saison, n, mn, mx,
             1.059 * (CASE WHEN iqr = 0 THEN sd ELSE least(sd, iqr / 1.349) END) * pow(n::DOUBLE, -0.2) AS h
      FROM st),
g AS (SELECT saison, n, h, pt.point, mn - 2 * h + pt.point * ((mx - mn + 4 * h) / 99) AS gx
      FROM p, (SELECT range::INTEGER AS point FROM range(0, 100)) pt WHERE h IS NOT NULL AND h > 0)
SELECT g.saison, g.point, g.gx AS x,
       sum(exp(-0.5 * pow((g.gx - r.x) / g.h, 2)) / (g.n * g.h * sqrt(2 * pi()))) AS density
FROM g JOIN rows r USING (saison)
GROUP BY g.saison, g.point, g.gx
