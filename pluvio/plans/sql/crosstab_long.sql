, complete AS (SELECT region, saison FROM readings WHERE region IS NOT NULL AND saison IS NOT NULL),
grid AS (SELECT r.region, s.saison FROM (SELECT DISTINCT region FROM complete) r,
                                        (SELECT DISTINCT saison FROM complete) s)
SELECT g.region, g.saison, count(c.region) AS n
FROM grid g LEFT JOIN complete c ON c.region = g.region AND c.saison = g.saison
GROUP BY g.region, g.saison
