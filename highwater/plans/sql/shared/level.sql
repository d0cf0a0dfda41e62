CASE WHEN flood_probability <= 0.475 THEN 'Low' WHEN flood_probability <= 0.52 THEN 'Medium' ELSE 'High' END
