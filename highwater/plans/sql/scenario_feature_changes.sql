WITH sides AS (SELECT scenario_id, side, $unpacked
               FROM (UNPIVOT $scenario_pairs ON baseline, scenario INTO NAME side VALUE profile)),
     moved AS (
         SELECT scenario_id, feature, place, max(value) FILTER (side = 'baseline') AS baseline_value,
                max(value) FILTER (side = 'scenario') AS scenario_value, scenario_value - baseline_value AS change
         FROM $feature_values(sides) JOIN $feature_names USING (feature)
         WHERE place > 20 AND NOT contains(feature, '_x_')
         GROUP BY scenario_id, feature, place
     )
SELECT scenario_id, feature, baseline_value, scenario_value, if(abs(change) < 1e-9, 0, change) AS delta,
       row_number() OVER (PARTITION BY scenario_id ORDER BY round(abs(delta), 9) DESC, place)::INT AS rank
FROM moved
