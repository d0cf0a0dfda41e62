SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       median(value) AS median, max(value) AS max_value
FROM $feature_names LEFT JOIN $feature_values(surveys) USING (feature)
WHERE feature NOT IN (SELECT factor FROM $factor_names)
GROUP BY feature
