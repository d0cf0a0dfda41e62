WITH known AS $labelled,
     found AS (
         SELECT feature, count(x) AS n, $correlation AS correlation, coalesce(abs(correlation) >= 0.85, false) AS leaks
         FROM $feature_names
         LEFT JOIN (SELECT feature, value AS x, flood_probability AS y FROM $feature_values(known)) USING (feature)
         GROUP BY feature
     )
SELECT *, NOT bool_or(leaks) OVER () AS gate_passed FROM found
