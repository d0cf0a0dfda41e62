SELECT factor,
       CASE WHEN factor IN ('monsoon_intensity', 'climate_change', 'coastal_vulnerability') THEN 'meteorology'
            WHEN factor IN ('topography_drainage', 'river_management', 'watersheds', 'landslides') THEN 'hydrology'
            WHEN factor IN ('dams_quality', 'drainage_systems', 'deteriorating_infrastructure', 'political_factors')
                THEN 'infrastructure'
            WHEN factor = 'ineffective_disaster_preparedness' THEN 'preparedness'
            ELSE 'land_use' END AS category,
       count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       median(value) AS median, max(value) AS max_value
FROM $factor_names LEFT JOIN $factor_values(surveys) USING (factor)
GROUP BY factor
