, n AS (SELECT count(*) AS n_rows FROM readings)
SELECT t.position, t."column", t.type, t.role, n.n_rows
FROM (VALUES (1, 'obs_id', 'bigint', 'numeric'), (2, 'station_id', 'bigint', 'numeric'),
             (3, 'observed_at', 'timestamp_ntz', 'other'), (4, 'received_at', 'timestamp_ntz', 'other'),
             (5, 'humidite', 'bigint', 'numeric'), (6, 'precipitations', 'bigint', 'numeric'),
             (7, 'vitesse_vent', 'bigint', 'numeric'), (8, 'region', 'string', 'categorical'),
             (9, 'saison', 'string', 'categorical'), (10, 'temperature_moyenne', 'double', 'numeric'))
     AS t(position, "column", type, role), n
