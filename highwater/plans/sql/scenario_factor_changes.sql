SELECT scenario_id, factor, baseline[place] AS baseline_value, scenario[place] AS scenario_value,
       scenario_value - baseline_value AS delta,
       row_number() OVER (PARTITION BY scenario_id ORDER BY abs(delta) DESC, place)::INT AS rank
FROM $scenario_pairs, $factor_names
WHERE abs(delta) > 0.01
QUALIFY rank <= 10
