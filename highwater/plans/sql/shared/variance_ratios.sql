-- One-way analysis of variance per `feature` of values that have a `level`.
(SELECT feature, sum(size)::BIGINT AS n, count(*) AS k, bool_and(varies) AS all_vary,
        sum(size * pow(mean - overall, 2)) / nullif(k - 1, 0) / nullif(sum(size * variance) / nullif(n - k, 0), 0) AS f
 FROM (SELECT feature, count(*) AS size, avg(value) AS mean, var_pop(value) AS variance,
              min(value) < max(value) AS varies,
              sum(sum(value)) OVER (PARTITION BY feature) / sum(count(*)) OVER (PARTITION BY feature) AS overall
       FROM $input GROUP BY feature, level)
 GROUP BY feature)
