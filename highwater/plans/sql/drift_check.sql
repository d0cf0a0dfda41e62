WITH sides AS (SELECT 0 AS part, false AS live, $factors FROM surveys UNION ALL SELECT 0, true, $factors FROM $requests)
FROM $ks_tests(sides)
