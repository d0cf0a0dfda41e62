WITH sides AS (SELECT district_id AS part, false AS live, $factors FROM surveys
               UNION ALL
               SELECT district_id, true, $factors FROM $requests)
SELECT part AS district_id, factor, n_reference, n_live, ks_stat, drifted,
       (sum(drifted::INT) OVER (PARTITION BY part))::INT AS drifted_factors
FROM $ks_distances(sides)
WHERE part IS NOT NULL AND n_reference >= 20 AND n_live >= 20
