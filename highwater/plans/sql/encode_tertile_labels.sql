WITH cuts AS (SELECT round(quantile_cont(flood_probability, 0.33333), 4) AS cut_low,
                     round(quantile_cont(flood_probability, 0.66667), 4) AS cut_high
              FROM $labelled),
     cut AS (
         SELECT survey_id, cut_low, cut_high,
                CASE WHEN isfinite(flood_probability)
                     THEN (flood_probability > cut_low)::INT + (flood_probability > cut_high)::INT END AS code
         FROM surveys, cuts
     ),
     seen AS (SELECT code, row_number() OVER (ORDER BY min(survey_id))::INT - 1 AS appearance_code
              FROM cut WHERE code IS NOT NULL GROUP BY code)
SELECT survey_id, cut_low, cut_high, level AS risk_level, code, (code = 0)::INT AS is_low,
       (code = 1)::INT AS is_medium, (code = 2)::INT AS is_high, appearance_code
FROM cut LEFT JOIN $levels USING (code) LEFT JOIN seen USING (code)
