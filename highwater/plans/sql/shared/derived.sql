environmental_risk, infrastructure_vulnerability, anthropogenic_pressure, hydrometeorological_risk,
monsoon_intensity_x_urbanization, deforestation_x_river_management, climate_change_x_dams_quality,
siltation_x_agricultural_practices, topography_drainage_x_monsoon_intensity, water_stress, infra_gap, eco_damage,
siltation_pressure, preparedness_deficit
