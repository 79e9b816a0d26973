, rng AS (SELECT min(temperature_moyenne) AS mn, max(temperature_moyenne) AS mx FROM readings)
SELECT r.obs_id, r.temperature_moyenne,
       CASE WHEN rng.mx = rng.mn THEN r.temperature_moyenne
            ELSE 0.0 + (r.temperature_moyenne - rng.mn) / (rng.mx - rng.mn) * 100.0 END AS scaled
FROM readings r, rng
