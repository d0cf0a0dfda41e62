SELECT survey_id, coalesce(names[:10], []) AS factors, coalesce(numbers[:10], []) AS ratings
FROM surveys
LEFT JOIN (SELECT survey_id, list(factor ORDER BY value DESC, place) AS names, list(value ORDER BY value DESC) AS numbers
           FROM $factor_values(surveys) JOIN $factor_names USING (factor) GROUP BY survey_id) USING (survey_id)
