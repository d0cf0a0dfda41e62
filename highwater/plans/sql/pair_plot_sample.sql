WITH drawn AS (FROM $labelled ORDER BY md5(survey_id || '|42') LIMIT 1200)
SELECT survey_id, level, environmental_risk, infrastructure_vulnerability, anthropogenic_pressure,
       hydrometeorological_risk
FROM $with_features(drawn)
