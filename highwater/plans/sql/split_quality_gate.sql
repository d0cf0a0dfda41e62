WITH prepared AS MATERIALIZED ($prepare_splits),
     fitted AS (FROM prepared WHERE split = 'train'),
     held_out AS (FROM prepared WHERE split = 'test')
SELECT 'missing_cells' AS check_name, sum(21 - list_count([$factors, flood_probability]))::DOUBLE AS observed,
       observed = 0 AS passed
FROM prepared
UNION ALL
SELECT 'test_share', avg((split = 'test')::INT) AS observed, observed BETWEEN 0.19 AND 0.21 FROM prepared
UNION ALL
SELECT 'shared_rows', count(*), count(*) = 0 FROM fitted JOIN held_out USING ($factors, flood_probability)
UNION ALL
SELECT 'rescaled_factors', 20 - count(*), count(*) = 20
FROM (SELECT factor FROM $factor_values(fitted)
      GROUP BY factor
      HAVING round(avg(value), 9) > 3 AND round(avg(value), 9) < 7 AND round(stddev_samp(value), 9) > 1.5)
UNION ALL
SELECT 'cut_gap', round(cut[2], 4) - round(cut[1], 4) AS observed, observed > 0
FROM (SELECT quantile_cont(flood_probability, [0.33333, 0.66667]) AS cut FROM fitted)
UNION ALL
SELECT split || '_' || level, avg((risk_level = level)::INT), NULL FROM prepared, $levels GROUP BY split, level
