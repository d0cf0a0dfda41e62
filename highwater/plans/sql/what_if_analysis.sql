WITH planned AS (SELECT scenario_id, district_id, $factors FROM scenarios WHERE $in_range),
     valid AS (SELECT district_id, $factors FROM districts WHERE $in_range),
     compared AS (
         SELECT scenario_id, before.served_class AS baseline_class, after.served_class AS scenario_class,
                round(before.p_high, 4) AS baseline_high, round(after.p_high, 4) AS scenario_high,
                round(100 * (scenario_high - baseline_high), 2) AS delta_points, $impact AS impact
         FROM $scored(planned) AS after JOIN $scored(valid) AS before USING (district_id)
     )
SELECT scenario_id, district_id,
       CASE WHEN impact IS NOT NULL THEN 'OK' WHEN district_id IN (SELECT district_id FROM districts) THEN 'OUT_OF_RANGE'
            ELSE 'NO_DISTRICT' END AS status,
       compared.* EXCLUDE (scenario_id)
FROM scenarios LEFT JOIN compared USING (scenario_id)
