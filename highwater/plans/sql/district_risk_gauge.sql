WITH valid AS (SELECT district_id, district_name, $unpacked
               FROM (SELECT district_id, district_name, $default_profile AS profile FROM districts WHERE $in_range))
SELECT district_id, raw.district_name, served_class, risk_score,
       CASE WHEN risk_score < 33.3 THEN 'LOW' WHEN risk_score < 66.6 THEN 'MEDIUM' ELSE 'HIGH' END AS band,
       environmental_risk, infrastructure_vulnerability, anthropogenic_pressure
FROM $scored(valid) JOIN $with_features(valid) AS raw USING (district_id)
