, per_obs AS (
    SELECT obs_id, count(*) AS copies, any_value(station_id) AS station_id,
           any_value(humidite) AS h, any_value(precipitations) AS p, any_value(vitesse_vent) AS v,
           any_value(temperature_moyenne) AS t, any_value(region) AS raw_region, any_value(saison) AS raw_saison,
           any_value(observed_at) AS observed_at, any_value(received_at) AS received_at
    FROM observations GROUP BY obs_id
), joined AS (
    SELECT o.*, r.humidite, r.precipitations, r.vitesse_vent, r.temperature_moyenne, r.region, r.saison
    FROM per_obs o JOIN readings r USING (obs_id)
)
SELECT station_id, sum(copies)::BIGINT AS rows, count(*) AS readings,
       sum((h IS NULL)::INT + (p IS NULL)::INT + (v IS NULL)::INT + (t IS NULL OR isnan(t))::INT)::BIGINT AS missing,
       sum((h IS NOT NULL AND humidite IS NULL)::INT + (p IS NOT NULL AND precipitations IS NULL)::INT
           + (v IS NOT NULL AND vitesse_vent IS NULL)::INT
           + (t IS NOT NULL AND NOT isnan(t) AND temperature_moyenne IS NULL)::INT)::BIGINT AS invalid,
       count(*) FILTER (WHERE (raw_region IS NOT NULL AND region IS NULL) OR (raw_saison IS NOT NULL AND saison IS NULL)) AS bad_labels,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(observed_at) > 3600000000) AS late
FROM joined GROUP BY station_id
