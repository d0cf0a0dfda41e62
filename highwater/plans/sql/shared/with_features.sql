-- The rows with null for missing factors, and with the derived features.
(SELECT *,
        list_avg([monsoon_intensity, landslides, deteriorating_infrastructure]) AS environmental_risk,
        list_avg([siltation, drainage_systems]) AS infrastructure_vulnerability,
        list_avg([urbanization, deforestation, encroachments, wetland_loss]) AS anthropogenic_pressure,
        list_avg([monsoon_intensity, climate_change, coastal_vulnerability]) AS hydrometeorological_risk,
        monsoon_intensity * urbanization AS monsoon_intensity_x_urbanization,
        deforestation * river_management AS deforestation_x_river_management,
        climate_change * dams_quality AS climate_change_x_dams_quality,
        siltation * agricultural_practices AS siltation_x_agricultural_practices,
        topography_drainage * monsoon_intensity AS topography_drainage_x_monsoon_intensity,
        monsoon_intensity / nullif(topography_drainage + 1e-6, 0) AS water_stress,
        urbanization / nullif(dams_quality + 1e-6, 0) AS infra_gap,
        deforestation * climate_change AS eco_damage,
        siltation / nullif(river_management + 1e-6, 0) AS siltation_pressure,
        ineffective_disaster_preparedness / nullif(drainage_systems + 1e-6, 0) AS preparedness_deficit
 FROM (SELECT * EXCLUDE (profile), $unpacked
       FROM (SELECT * EXCLUDE ($factors), [CASE WHEN isfinite(x) THEN x END FOR x IN [$factors]] AS profile
             FROM $input)))
