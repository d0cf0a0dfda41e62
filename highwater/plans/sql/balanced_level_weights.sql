WITH counts AS (SELECT level, count(survey_id) AS n FROM $levels LEFT JOIN $labelled USING (level) GROUP BY level),
     weighted AS (SELECT *, 100 * n / nullif(sum(n) OVER (), 0) AS percent, sum(n) OVER () / nullif(3 * n, 0) AS weight
                  FROM counts)
SELECT *, max(weight) FILTER (level = 'High') OVER () / max(weight) FILTER (level = 'Low') OVER () AS high_to_low
FROM weighted
