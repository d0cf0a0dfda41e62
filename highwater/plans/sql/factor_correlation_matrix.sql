WITH cells AS MATERIALIZED $factor_values(surveys),
     pairs AS (SELECT a.factor AS factor_a, b.factor AS factor_b
               FROM $factor_names AS a JOIN $factor_names AS b ON a.place < b.place),
     paired AS (SELECT a.factor AS factor_a, b.factor AS factor_b, a.value AS x, b.value AS y
                FROM cells AS a JOIN cells AS b USING (survey_id)),
     found AS (
         SELECT factor_a, factor_b, count(x) AS n, CASE WHEN n >= 3 THEN $correlation END AS correlation
         FROM pairs LEFT JOIN paired USING (factor_a, factor_b)
         GROUP BY factor_a, factor_b
     )
SELECT *, $correlation_p_value AS p_value FROM found
