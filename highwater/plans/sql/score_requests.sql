WITH given AS (
    SELECT request_id, arg_min(factor, place) FILTER (NOT isnan(value) AND value NOT BETWEEN 0 AND 15) AS bad_factor,
           (count(*) FILTER (value IS NULL OR isnan(value)))::INT AS defaulted
    FROM (FROM $requests UNPIVOT INCLUDE NULLS (value FOR factor IN ($factors))) JOIN $factor_names USING (factor)
    GROUP BY request_id
),
valid AS (FROM $requests WHERE $in_range)
SELECT request_id, (SELECT model_version FROM $models WHERE is_current) AS model_version,
       CASE WHEN bad_factor IS NOT NULL THEN 'REJECTED' WHEN served_class = 'UNCERTAIN' THEN 'UNCERTAIN'
            ELSE 'PREDICTED' END AS decision,
       bad_factor, defaulted, $answer
FROM given LEFT JOIN $scored(valid) USING (request_id)
