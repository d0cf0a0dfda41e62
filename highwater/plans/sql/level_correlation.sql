WITH known AS (SELECT *, code AS y FROM $labelled JOIN $levels USING (level)),
     found AS (
         SELECT factor, count(x) AS n, CASE WHEN n >= 3 THEN $correlation END AS correlation
         FROM $factor_names LEFT JOIN (SELECT factor, value AS x, y FROM $factor_values(known)) USING (factor)
         GROUP BY factor
     )
SELECT *, coalesce(p_value < 0.05, false) AS significant FROM (SELECT *, $correlation_p_value AS p_value FROM found)
