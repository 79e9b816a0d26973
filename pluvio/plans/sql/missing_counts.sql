, per_column AS (
    SELECT 'obs_id' AS "column", count(*) FILTER (WHERE obs_id IS NULL) AS missing FROM readings
    UNION ALL SELECT 'station_id', count(*) FILTER (WHERE station_id IS NULL) FROM readings
    UNION ALL SELECT 'observed_at', count(*) FILTER (WHERE observed_at IS NULL) FROM readings
    UNION ALL SELECT 'received_at', count(*) FILTER (WHERE received_at IS NULL) FROM readings
    UNION ALL SELECT 'humidite', count(*) FILTER (WHERE humidite IS NULL) FROM readings
    UNION ALL SELECT 'precipitations', count(*) FILTER (WHERE precipitations IS NULL) FROM readings
    UNION ALL SELECT 'vitesse_vent', count(*) FILTER (WHERE vitesse_vent IS NULL) FROM readings
    UNION ALL SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM readings
    UNION ALL SELECT 'saison', count(*) FILTER (WHERE saison IS NULL) FROM readings
    UNION ALL SELECT 'temperature_moyenne', count(*) FILTER (WHERE temperature_moyenne IS NULL) FROM readings
)
SELECT "column", missing, sum(missing) OVER () > 0 AS any_missing FROM per_column
