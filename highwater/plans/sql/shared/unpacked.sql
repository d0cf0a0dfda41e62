-- The list `profile` as one column per factor.
profile[1] AS monsoon_intensity, profile[2] AS topography_drainage, profile[3] AS river_management,
profile[4] AS deforestation, profile[5] AS urbanization, profile[6] AS climate_change, profile[7] AS dams_quality,
profile[8] AS siltation, profile[9] AS agricultural_practices, profile[10] AS encroachments,
profile[11] AS ineffective_disaster_preparedness, profile[12] AS drainage_systems,
profile[13] AS coastal_vulnerability, profile[14] AS landslides, profile[15] AS watersheds,
profile[16] AS deteriorating_infrastructure, profile[17] AS population_score, profile[18] AS wetland_loss,
profile[19] AS inadequate_planning, profile[20] AS political_factors
