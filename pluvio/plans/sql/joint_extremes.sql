, q AS (SELECT quantile_cont(precipitations, 0.8)::DOUBLE AS qp, quantile_cont(vitesse_vent, 0.3)::DOUBLE AS qv
        FROM readings)
SELECT r.obs_id, r.precipitations, r.vitesse_vent
FROM readings r, q
WHERE r.precipitations > q.qp AND r.vitesse_vent < q.qv
