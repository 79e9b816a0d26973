, raw AS (SELECT * FROM observations),
q AS (
    SELECT 'humidite' AS c, quantile_cont(humidite, 0.25)::DOUBLE AS q1, quantile_cont(humidite, 0.75)::DOUBLE AS q3 FROM raw
    UNION ALL SELECT 'precipitations', quantile_cont(precipitations, 0.25), quantile_cont(precipitations, 0.75) FROM raw
    UNION ALL SELECT 'vitesse_vent', quantile_cont(vitesse_vent, 0.25), quantile_cont(vitesse_vent, 0.75) FROM raw
    UNION ALL SELECT 'temperature_moyenne', quantile_cont(temperature_moyenne, 0.25) FILTER (WHERE NOT isnan(temperature_moyenne)),
                                            quantile_cont(temperature_moyenne, 0.75) FILTER (WHERE NOT isnan(temperature_moyenne)) FROM raw
), vals AS (
    SELECT 'humidite' AS c, humidite::DOUBLE AS x FROM raw
    UNION ALL SELECT 'precipitations', precipitations::DOUBLE FROM raw
    UNION ALL SELECT 'vitesse_vent', vitesse_vent::DOUBLE FROM raw
    UNION ALL SELECT 'temperature_moyenne', CASE WHEN NOT isnan(temperature_moyenne) THEN temperature_moyenne END FROM raw
), outliers AS (
    SELECT q.c, count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS n
    FROM q JOIN vals v USING (c) GROUP BY q.c
), cols AS (SELECT * FROM (VALUES ('humidite'), ('precipitations'), ('vitesse_vent'), ('region'), ('saison'),
                                  ('temperature_moyenne')) t(c)),
missing AS (
    SELECT 'humidite' AS c, count(*) FILTER (WHERE humidite IS NULL) AS n FROM raw
    UNION ALL SELECT 'precipitations', count(*) FILTER (WHERE precipitations IS NULL) FROM raw
    UNION ALL SELECT 'vitesse_vent', count(*) FILTER (WHERE vitesse_vent IS NULL) FROM raw
    UNION ALL SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM raw
    UNION ALL SELECT 'saison', count(*) FILTER (WHERE saison IS NULL) FROM raw
    UNION ALL SELECT 'temperature_moyenne', count(*) FILTER (WHERE temperature_moyenne IS NULL OR isnan(temperature_moyenne)) FROM raw
)
SELECT 'present' AS "check", c AS "column", true AS passed, NULL::BIGINT AS n FROM cols
UNION ALL SELECT 'missing', c, n = 0, n FROM missing
UNION ALL SELECT 'numeric', c, true, NULL::BIGINT FROM cols WHERE c NOT IN ('region', 'saison')
UNION ALL SELECT 'outliers', c, NULL::BOOLEAN, n FROM outliers
