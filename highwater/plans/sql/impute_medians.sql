WITH medians AS (
    SELECT list(middle ORDER BY place) AS middles, list(factor ORDER BY place) AS names
    FROM $factor_names
    LEFT JOIN (SELECT factor, median(value) AS middle FROM $factor_values(surveys) GROUP BY factor) USING (factor)
)
SELECT request_id, $unpacked, imputed
FROM (SELECT request_id, [if(isfinite(x), x, middles[i]) FOR x, i IN [$factors]] AS profile,
             list_where(names, [isfinite(x) IS NOT TRUE FOR x IN [$factors]]) AS imputed
      FROM $requests, medians)
