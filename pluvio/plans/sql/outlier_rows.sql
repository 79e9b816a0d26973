, q AS (SELECT quantile_cont(precipitations, 0.25)::DOUBLE AS q1, quantile_cont(precipitations, 0.75)::DOUBLE AS q3
        FROM readings),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT r.obs_id, r.precipitations::DOUBLE AS value, r.region, r.saison,
       CASE WHEN r.precipitations < f.lo THEN 'low' ELSE 'high' END AS side
FROM readings r, f
WHERE r.precipitations < f.lo OR r.precipitations > f.hi
