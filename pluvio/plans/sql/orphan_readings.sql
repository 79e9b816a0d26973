SELECT r.station_id, count(*) AS n_readings, min(r.observed_at) AS first_seen, max(r.observed_at) AS last_seen
FROM readings r
WHERE r.station_id IS NULL OR r.station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY r.station_id
