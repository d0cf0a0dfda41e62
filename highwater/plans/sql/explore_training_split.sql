WITH fitted AS (SELECT *, risk_level AS level FROM ($prepare_splits) WHERE split = 'train'),
     cells AS MATERIALIZED $feature_values(fitted),
     chosen AS (FROM $feature_names LEFT JOIN $variance_ratios(cells) USING (feature)
                ORDER BY f DESC NULLS LAST, place LIMIT 12),
     kept AS (FROM cells JOIN chosen USING (feature))
SELECT feature_a, feature_b, f_a, f_b, count(*) AS n, $correlation AS correlation
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b, a.f AS f_a, b.f AS f_b, a.value AS x, b.value AS y
      FROM kept AS a JOIN kept AS b ON a.survey_id = b.survey_id AND a.place > b.place)
GROUP BY ALL
