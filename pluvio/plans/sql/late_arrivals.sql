, d AS (SELECT region, observed_at::DATE AS day,
               (epoch_us(received_at) - epoch_us(observed_at)) / 1000000.0 AS delay FROM readings)
SELECT region, day, count(*) AS n_readings, count(*) FILTER (WHERE delay > 3600) AS n_late,
       floor(max(delay))::BIGINT AS max_delay_s
FROM d GROUP BY region, day
