, per_station AS (
    SELECT station_id, month(observed_at)::INTEGER AS month, count(temperature_moyenne) AS n,
           avg(temperature_moyenne) AS station_mean
    FROM readings WHERE station_id IS NOT NULL GROUP BY 1, 2
), per_region AS (
    SELECT region, month(observed_at)::INTEGER AS month, avg(temperature_moyenne) AS region_mean
    FROM readings WHERE region IS NOT NULL GROUP BY 1, 2
)
SELECT p.station_id, p.month, s.region, p.n, p.station_mean, r.region_mean,
       p.station_mean - r.region_mean AS anomaly
FROM per_station p
JOIN stations s ON s.station_id = p.station_id
LEFT JOIN per_region r ON r.region = s.region AND r.month = p.month
