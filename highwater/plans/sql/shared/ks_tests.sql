(WITH found AS (
     SELECT factor, coalesce(n_reference, 0) AS a, coalesce(n_live, 0) AS b, least(a, b) >= 20 AS enough, drifted,
            CASE WHEN enough THEN ks_stat END AS distance, distance * sqrt(a * b / (a + b)) AS x
     FROM $factor_names LEFT JOIN $ks_distances($input) USING (factor)
 )
 SELECT factor, a AS n_reference, b AS n_live, distance AS ks_stat,
        CASE WHEN x < 0.1 THEN 1
             ELSE 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * x * x) FOR k IN range(1, 200)]) END AS p_value,
        enough AND drifted AS drifted, CASE WHEN NOT enough THEN 'Insufficient samples' END AS note
 FROM found)
