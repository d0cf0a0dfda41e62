WITH known AS $labelled,
     cells AS MATERIALIZED $feature_values(known),
     quartiles AS (SELECT feature, level, quantile_cont(value, 0.25) AS q1, median(value) AS median,
                          quantile_cont(value, 0.75) AS q3
                   FROM cells GROUP BY feature, level)
SELECT feature, level, count(*) AS n, q1, median, q3, least(min(value) FILTER (inside), q1) AS whisker_low,
       greatest(max(value) FILTER (inside), q3) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
      FROM cells JOIN quartiles USING (feature, level))
GROUP BY feature, level, q1, median, q3
