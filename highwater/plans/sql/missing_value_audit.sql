WITH cells AS (
    SELECT 'surveys' AS table_name, column_name, value
    FROM surveys UNPIVOT INCLUDE NULLS (value FOR column_name IN ($factors, flood_probability))
    UNION ALL
    SELECT 'live_inputs', column_name, value
    FROM live_inputs UNPIVOT INCLUDE NULLS (value FOR column_name IN ($factors))
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (isnan(value)) AS n_nan, count(*) FILTER (isinf(value)) AS n_infinite,
       count(*) FILTER (isfinite(value) AND value NOT BETWEEN 0 AND if(column_name = 'flood_probability', 1, 15))
           AS n_out_of_range,
       n_null + n_nan + n_infinite = 0 AS complete
FROM cells
GROUP BY table_name, column_name
