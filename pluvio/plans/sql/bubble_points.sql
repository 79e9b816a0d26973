, rng AS (SELECT min(precipitations)::DOUBLE AS mn, max(precipitations)::DOUBLE AS mx FROM readings)
SELECT r.obs_id, r.temperature_moyenne AS x, r.humidite::DOUBLE AS y, r.region, r.saison,
       CASE WHEN r.precipitations IS NULL THEN NULL WHEN rng.mx = rng.mn THEN 20.0
            ELSE 5.0 + (r.precipitations - rng.mn) / (rng.mx - rng.mn) * 45.0 END AS size
FROM readings r, rng
WHERE r.temperature_moyenne IS NOT NULL AND r.humidite IS NOT NULL
