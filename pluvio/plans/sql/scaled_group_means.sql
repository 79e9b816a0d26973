, ranges AS (SELECT variable, min(x) AS mn, max(x) AS mx FROM measures GROUP BY variable)
SELECT m.region, m.variable,
       avg(CASE WHEN r.mx = r.mn THEN m.x ELSE 100.0 * (m.x - r.mn) / (r.mx - r.mn) END) AS mean_scaled
FROM measures m JOIN ranges r USING (variable)
WHERE m.region IS NOT NULL
GROUP BY m.region, m.variable
