WITH live AS (SELECT *, request_time::DATE AS part FROM $requests)
SELECT part AS day, factor, n_live, psi, outside_share, coalesce(psi > 0.10, false) AS alert FROM $stability(live)
