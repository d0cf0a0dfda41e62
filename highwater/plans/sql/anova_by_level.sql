-- With three levels the p-value has a closed form; with two, the test is that of a correlation.
WITH known AS $labelled,
     cells AS (SELECT factor AS feature, level, value FROM $factor_values(known)),
     tested AS (
         SELECT factor, place, k, coalesce(n, 0) AS n,
                CASE WHEN all_vary AND k = (SELECT count(DISTINCT level) FROM known) THEN f END AS f_statistic,
                sqrt(f / (f + n - 2)) AS correlation
         FROM $factor_names LEFT JOIN $variance_ratios(cells) ON factor = feature
     )
SELECT factor, n, f_statistic,
       if(k = 3 OR f_statistic IS NULL,
          pow(1 + 2 * f_statistic / (n - 3), -(n - 3) / 2), $correlation_p_value) AS p_value,
       coalesce(p_value < 0.05, false) AS significant,
       CASE WHEN f_statistic IS NULL THEN 'Insufficient data or zero variance' END AS note,
       row_number() OVER (ORDER BY round(f_statistic, 9) DESC NULLS LAST, place)::INT AS rank
FROM tested
