WITH reported AS (FROM $requests JOIN $final_outcomes USING (request_id) WHERE $in_range),
     cases AS (SELECT 'past' AS part, level AS actual, top_level AS predicted FROM $scored_surveys WHERE is_current
               UNION ALL
               SELECT 'live', actual, top_level FROM $scored(reported)),
     measures AS (
         SELECT (SELECT model_version FROM $models WHERE is_current) AS model_version,
                (SELECT max(psi) FROM ($population_stability)) AS max_psi,
                (SELECT count(*) FROM ($drift_check) WHERE drifted)::INT AS drifted_factors,
                coalesce(max(n) FILTER (part = 'live'), 0) AS monitored,
                max(f1_weighted) FILTER (part = 'past') AS reference_f1,
                max(f1_weighted) FILTER (part = 'live') AS live_f1,
                (reference_f1 - live_f1) / nullif(reference_f1, 0) AS f1_drop
         FROM $quality(cases)
     )
SELECT *, list_where(['PSI', 'KS', 'F1'], [(max_psi > 0.20) IS TRUE, drifted_factors >= 3, (f1_drop > 0.05) IS TRUE])
              AS reasons,
       len(reasons) > 0 AS retrain
FROM measures
