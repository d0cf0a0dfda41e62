WITH sides AS (SELECT *, 0 AS part, split = 'test' AS live FROM ($prepare_splits))
SELECT factor, n_reference AS n_train, n_live AS n_test, ks_stat, p_value,
       coalesce(p_value < 0.05, false) AS drift_detected, note
FROM $ks_tests(sides)
