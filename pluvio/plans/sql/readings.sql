-- Cleaned readings: one row per obs_id, canonical labels, invalid measures null.
WITH dedup AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY received_at) = 1
), readings AS (
    SELECT
        obs_id, station_id, observed_at, received_at,
        CASE WHEN humidite BETWEEN 0 AND 100 THEN humidite END AS humidite,
        CASE WHEN precipitations >= 0 THEN precipitations END AS precipitations,
        CASE WHEN vitesse_vent >= 0 THEN vitesse_vent END AS vitesse_vent,
        CASE nfc_normalize(lower(regexp_replace(region, '^\s+|\s+$', '', 'g')))
            WHEN 'centre' THEN 'Centre' WHEN 'est' THEN 'Est' WHEN 'nord' THEN 'Nord'
            WHEN 'ouest' THEN 'Ouest' WHEN 'sud' THEN 'Sud' END AS region,
        CASE nfc_normalize(lower(regexp_replace(saison, '^\s+|\s+$', '', 'g')))
            WHEN 'saison_des_pluies' THEN 'saison_des_pluies'
            WHEN 'saison_sèche' THEN 'saison_sèche'
            WHEN 'saison_seche' THEN 'saison_sèche' END AS saison,
        CASE WHEN NOT isnan(temperature_moyenne) AND temperature_moyenne BETWEEN -90 AND 60
             THEN temperature_moyenne END AS temperature_moyenne
    FROM dedup
), measures AS (
    SELECT obs_id, region, saison, 'humidite' AS variable, 1 AS pos, humidite::DOUBLE AS x FROM readings
    UNION ALL SELECT obs_id, region, saison, 'precipitations', 2, precipitations::DOUBLE FROM readings
    UNION ALL SELECT obs_id, region, saison, 'vitesse_vent', 3, vitesse_vent::DOUBLE FROM readings
    UNION ALL SELECT obs_id, region, saison, 'temperature_moyenne', 4, temperature_moyenne FROM readings
)
