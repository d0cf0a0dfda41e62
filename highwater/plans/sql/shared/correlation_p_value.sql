-- The density of a correlation under independence, integrated over both tails by Simpson's rule.
list_sum([
    CASE WHEN i IN (0, 20000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
        * pow(sin(acos(least(abs(correlation), 1)) * i / 20000), n - 3)
    FOR i IN range(20001) IF correlation IS NOT NULL
]) * acos(least(abs(correlation), 1)) / 60000
   * 2 / sqrt(pi()) * exp(lgamma(greatest(n - 1, 1) / 2) - lgamma(greatest(n - 2, 1) / 2))
