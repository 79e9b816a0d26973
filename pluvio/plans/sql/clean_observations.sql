SELECT obs_id, station_id, observed_at, received_at, humidite, precipitations, vitesse_vent,
       region, saison, temperature_moyenne
FROM readings
