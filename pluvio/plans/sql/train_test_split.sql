SELECT obs_id,
       CASE WHEN ('0x' || substr(md5('42|' || obs_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS split
FROM readings
WHERE temperature_moyenne IS NOT NULL AND humidite IS NOT NULL AND precipitations IS NOT NULL
  AND vitesse_vent IS NOT NULL AND region IS NOT NULL AND saison IS NOT NULL
