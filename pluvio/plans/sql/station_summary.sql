, per AS (
    SELECT station_id, count(*) AS n_readings, avg(temperature_moyenne) AS temp_mean,
           min(temperature_moyenne) AS temp_min, max(temperature_moyenne) AS temp_max,
           avg(humidite)::DOUBLE AS hum_mean, sum(precipitations)::BIGINT AS rain_total,
           min(observed_at) AS first_seen, max(observed_at) AS last_seen
    FROM readings WHERE station_id IS NOT NULL GROUP BY station_id
)
SELECT s.station_id, s.station_code, s.region, coalesce(p.n_readings, 0) AS n_readings,
       p.temp_mean, p.temp_min, p.temp_max, p.hum_mean, p.rain_total, p.first_seen, p.last_seen
FROM stations s LEFT JOIN per p USING (station_id)
