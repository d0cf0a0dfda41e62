(SELECT factor AS feature, place FROM $factor_names
 UNION ALL
 SELECT unnest(names), 20 + generate_subscripts(names, 1) FROM (SELECT [
    'environmental_risk', 'infrastructure_vulnerability', 'anthropogenic_pressure', 'hydrometeorological_risk',
    'monsoon_intensity_x_urbanization', 'deforestation_x_river_management', 'climate_change_x_dams_quality',
    'siltation_x_agricultural_practices', 'topography_drainage_x_monsoon_intensity', 'water_stress', 'infra_gap',
    'eco_damage', 'siltation_pressure', 'preparedness_deficit'
] AS names))
