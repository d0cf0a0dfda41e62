WITH matches AS (
    SELECT scenario_id, intervention,
           bool_and(abs(coalesce(scenario[place] - baseline[place], 0) - delta) <= 0.5) AS fits
    FROM $scenario_pairs, (FROM interventions LEFT JOIN $factor_names ON feature = factor)
    GROUP BY ALL
)
SELECT scenario_id, coalesce(list(intervention ORDER BY intervention) FILTER (fits), []) AS detected,
       NOT bool_or(fits) AS is_custom
FROM matches
GROUP BY scenario_id
