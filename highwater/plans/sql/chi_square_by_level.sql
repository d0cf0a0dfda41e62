-- The p-value has a closed form for 2 and 4 degrees of freedom; for 1, it is Craig's integral by midpoints.
WITH cells AS (UNPIVOT ($tertile_contingency) ON n_low, n_medium, n_high INTO NAME level VALUE observed),
     margins AS (
         SELECT *, sum(observed) OVER (PARTITION BY factor, bin) * sum(observed) OVER (PARTITION BY factor, level)
                       / sum(observed) OVER (PARTITION BY factor) AS expected
         FROM cells
     ),
     tested AS (
         SELECT factor, ((count(DISTINCT bin) - 1) * (count(DISTINCT level) - 1))::INT AS dof,
                if(dof = 1, sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected),
                   sum(pow(observed - expected, 2) / expected)) AS chi2
         FROM margins WHERE expected > 0 GROUP BY factor HAVING dof > 0
     )
SELECT factor, chi2, dof,
       if(dof = 1, list_avg([exp(-chi2 / 2 / pow(sin(pi() * (i + 0.5) / 20000), 2)) FOR i IN range(10000)]),
          exp(-chi2 / 2) * if(dof = 4, 1 + chi2 / 2, 1)) AS p_value,
       coalesce(p_value < 0.05, false) AS significant, CASE WHEN chi2 IS NULL THEN 'Insufficient bins' END AS note,
       row_number() OVER (ORDER BY round(chi2, 9) DESC NULLS LAST, place)::INT AS rank
FROM $factor_names LEFT JOIN tested USING (factor)
