SELECT unnest(['scenarios.csv', 'scenarios.json', 'scenarios.bin']) AS target, scenario_id, district_id, title, $factors
FROM $with_features(scenarios)
