SELECT model_version, count(*) FILTER (level = 'High') AS high_support,
       count(*) FILTER (level = 'High' AND top_level != 'High') AS missed,
       count(*) FILTER (level != 'High' AND top_level = 'High') AS false_alarms,
       5 * missed + false_alarms AS cost, cost / nullif(5 * high_support, 0) AS normalised_cost
FROM $scored_surveys
GROUP BY model_version
