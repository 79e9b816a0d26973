SELECT obs_id, count(*) AS copies, any_value(station_id) AS station_id
FROM observations GROUP BY obs_id HAVING count(*) >= 2
