WITH prepared AS ($prepare_splits),
     raw AS MATERIALIZED $factor_values(prepared),
     caps AS (SELECT factor, quantile_cont(value, [0.01, 0.99]) AS cap FROM raw WHERE split = 'train' GROUP BY factor),
     listed AS (SELECT list(cap ORDER BY place) AS bounds FROM $factor_names LEFT JOIN caps USING (factor)),
     clipped AS (
         SELECT survey_id, split, risk_level AS level, $unpacked
         FROM (SELECT survey_id, split, risk_level,
                      [least(greatest(x, bounds[i][1]), bounds[i][2]) FOR x, i IN [$factors]] AS profile
               FROM prepared, listed)
     ),
     cells AS MATERIALIZED $feature_values(clipped),
     fitted AS (FROM cells WHERE split = 'train')
SELECT survey_id, split, level AS risk_level, list(feature ORDER BY place) AS features,
       list((value - centre) / spread ORDER BY place) AS vector
FROM cells JOIN $ranked_features(fitted) USING (feature)
WHERE rank <= 12
GROUP BY ALL
