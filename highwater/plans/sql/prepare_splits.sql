WITH known AS $labelled,
     deciles AS (
         SELECT min(flood_probability) AS lowest,
                list_distinct(quantile_cont(flood_probability, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS edges
         FROM known
     ),
     strata AS (SELECT known.*, len([e FOR e IN edges IF e > lowest AND e < flood_probability])::INT AS stratum
                FROM known, deciles),
     drawn AS (
         SELECT *, if(row_number() OVER (PARTITION BY stratum ORDER BY md5(survey_id || '|42'))
                          <= round(count(*) OVER (PARTITION BY stratum) / 5), 'test', 'train') AS split
         FROM strata
     ),
     train AS (FROM drawn WHERE split = 'train'),
     medians AS (
         SELECT list(middle ORDER BY place) AS middles
         FROM $factor_names
         LEFT JOIN (SELECT factor, median(value) AS middle FROM $factor_values(train) GROUP BY factor) USING (factor)
     ),
     cuts AS (SELECT quantile_cont(flood_probability, [0.33333, 0.66667]) AS cut FROM train)
SELECT survey_id, stratum, split, $unpacked, flood_probability,
       CASE WHEN flood_probability <= round(cut[1], 4) THEN 'Low'
            WHEN flood_probability <= round(cut[2], 4) THEN 'Medium' ELSE 'High' END AS risk_level
FROM (SELECT * EXCLUDE ($factors), [if(isfinite(x), x, middles[i]) FOR x, i IN [$factors]] AS profile
      FROM drawn, medians, cuts)
