-- The Kolmogorov-Smirnov distance per `part` and `factor` of values that are `live` or not.
(SELECT part, factor, n_reference::BIGINT AS n_reference, n_live::BIGINT AS n_live,
        max(abs(past * n_live - present * n_reference)) / nullif(n_reference * n_live, 0) AS ks_stat,
        5 * max(abs(past * n_live - present * n_reference)) > n_reference * n_live AS drifted
 FROM (SELECT part, factor,
              sum((NOT live)::INT) OVER (PARTITION BY part, factor ORDER BY value) AS past,
              sum(live::INT) OVER (PARTITION BY part, factor ORDER BY value) AS present,
              sum((NOT live)::INT) OVER (PARTITION BY part, factor) AS n_reference,
              sum(live::INT) OVER (PARTITION BY part, factor) AS n_live
       FROM $factor_values($input))
 GROUP BY part, factor, n_reference, n_live)
