-- Scaling and rank per `feature` of values that have a `level`.
(SELECT feature, place, centre, spread, f AS f_statistic,
        row_number() OVER (ORDER BY round(f, 9) DESC NULLS LAST, place)::INT AS rank
 FROM $feature_names
 LEFT JOIN $variance_ratios($input) USING (feature)
 LEFT JOIN (SELECT feature, avg(value) AS centre, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
            FROM $input GROUP BY feature) USING (feature))
