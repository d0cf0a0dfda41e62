WITH known AS $labelled,
     cells AS MATERIALIZED (FROM $feature_values(known) JOIN $feature_names USING (feature)
                            WHERE place BETWEEN 21 AND 24),
     shapes AS (
         SELECT feature, level, min(value) AS low, max(value) AS high,
                stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
                sum(count(*)) OVER (PARTITION BY feature) AS size
         FROM cells GROUP BY feature, level
     ),
     grid AS (SELECT *, low - 3 * bandwidth + (high - low + 6 * bandwidth) * point / 199 AS x
              FROM (SELECT *, unnest(range(200))::INT AS point FROM shapes WHERE low < high))
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density)
FROM (SELECT feature, level, point, bandwidth, x,
             sum(exp(-0.5 * pow((x - value) / bandwidth, 2)) / bandwidth / sqrt(2 * pi()) / size) AS density
      FROM grid JOIN cells USING (feature, level) GROUP BY ALL)
