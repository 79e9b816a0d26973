, ranges AS (
    SELECT variable, min(x) AS mn, max(x) AS mx, (max(x) - min(x)) / 30 AS w,
           CASE WHEN max(x) = min(x) THEN 1 ELSE 30 END AS nb
    FROM measures WHERE x IS NOT NULL GROUP BY variable
), grid AS (
    SELECT r.variable, b.bin, r.mn, r.mx, r.w, r.nb,
           CASE WHEN r.nb = 1 THEN r.mn ELSE r.mn + (b.bin - 1) * r.w END AS lo,
           CASE WHEN r.nb = 1 THEN r.mn WHEN b.bin = r.nb THEN r.mx ELSE r.mn + b.bin * r.w END AS hi
    FROM ranges r, (SELECT range::INTEGER AS bin FROM range(1, 31)) b
    WHERE b.bin <= r.nb
)
SELECT g.variable, g.bin, g.lo, g.hi,
       count(m.x) AS n
FROM grid g LEFT JOIN measures m
  ON m.variable = g.variable AND m.x IS NOT NULL
 AND (g.nb = 1 OR (m.x >= g.lo AND (m.x < g.hi OR (g.bin = g.nb AND m.x <= g.hi))))
GROUP BY g.variable, g.bin, g.lo, g.hi
