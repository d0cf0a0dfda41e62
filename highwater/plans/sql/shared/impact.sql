CASE sign(delta_points) WHEN 1 THEN 'INCREASE' WHEN -1 THEN 'REDUCTION' WHEN 0 THEN 'NO CHANGE' END
