(SELECT scenario_id, baseline, scenario
 FROM (SELECT scenario_id, district_id, $default_profile AS scenario FROM scenarios WHERE $in_range)
 JOIN (SELECT district_id, $default_profile AS baseline FROM districts WHERE $in_range) USING (district_id))
