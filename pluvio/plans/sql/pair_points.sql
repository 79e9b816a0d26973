SELECT a.variable AS var_x, b.variable AS var_y, a.obs_id, a.x, b.x AS y, a.saison
FROM measures a JOIN measures b USING (obs_id)
WHERE a.variable <> b.variable AND a.x IS NOT NULL AND b.x IS NOT NULL
