WITH live AS (SELECT *, 0 AS part FROM $requests)
SELECT factor, psi, outside_share, coalesce(psi > 0.10, false) AS alert
FROM $factor_names LEFT JOIN $stability(live) USING (factor)
