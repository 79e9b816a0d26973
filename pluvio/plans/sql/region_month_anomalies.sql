, rows AS (
    SELECT region, date_trunc('month', observed_at)::DATE AS month, temperature_moyenne AS t, precipitations AS p
    FROM readings WHERE region IS NOT NULL
), months AS (
    SELECT region, month, count(*) AS n, avg(t) AS temp_mean, avg(p)::DOUBLE AS rain_mean FROM rows GROUP BY 1, 2
), normals AS (
    SELECT region, month(month) AS m, avg(t) AS temp_normal, avg(p)::DOUBLE AS rain_normal FROM rows GROUP BY 1, 2
)
SELECT region, month, n, temp_mean, temp_normal, temp_mean - temp_normal AS temp_anomaly,
       rain_mean, rain_normal, rain_mean - rain_normal AS rain_anomaly
FROM months JOIN normals USING (region) WHERE m = month(month)
