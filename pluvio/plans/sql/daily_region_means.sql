SELECT region, observed_at::DATE AS day, count(*) AS n,
       avg(humidite)::DOUBLE AS humidite, avg(precipitations)::DOUBLE AS precipitations,
       avg(vitesse_vent)::DOUBLE AS vitesse_vent, avg(temperature_moyenne)::DOUBLE AS temperature_moyenne
FROM readings WHERE region IS NOT NULL GROUP BY 1, 2
