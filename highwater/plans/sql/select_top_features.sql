WITH known AS $labelled,
     medians AS (SELECT factor, median(value) AS middle FROM $factor_values(known) GROUP BY factor),
     filled AS MATERIALIZED (
         SELECT survey_id, level, factor, if(isfinite(value), value, middle) AS value
         FROM (FROM known UNPIVOT INCLUDE NULLS (value FOR factor IN ($factors))) LEFT JOIN medians USING (factor)
     ),
     caps AS (SELECT factor, quantile_cont(value, [0.01, 0.99]) AS cap FROM filled GROUP BY factor),
     clipped AS (
         SELECT level, $unpacked
         FROM (SELECT level, list(least(greatest(value, cap[1]), cap[2]) ORDER BY place) AS profile
               FROM filled JOIN caps USING (factor) JOIN $factor_names USING (factor) GROUP BY survey_id, level)
     ),
     cells AS MATERIALIZED $feature_values(clipped)
SELECT feature, centre, spread, f_statistic, rank, rank <= 12 AS selected FROM $ranked_features(cells)
