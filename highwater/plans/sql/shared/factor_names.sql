(SELECT unnest(names) AS factor, generate_subscripts(names, 1) AS place FROM (SELECT [
    'monsoon_intensity', 'topography_drainage', 'river_management', 'deforestation', 'urbanization',
    'climate_change', 'dams_quality', 'siltation', 'agricultural_practices', 'encroachments',
    'ineffective_disaster_preparedness', 'drainage_systems', 'coastal_vulnerability', 'landslides', 'watersheds',
    'deteriorating_infrastructure', 'population_score', 'wetland_loss', 'inadequate_planning', 'political_factors'
] AS names))
