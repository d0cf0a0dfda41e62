WITH valid AS (SELECT district_id, $factors FROM districts WHERE $in_range),
     changed AS (
         SELECT district_id, intervention, $unpacked
         FROM (SELECT district_id, intervention,
                      [least(greatest(x + deltas[i], 0), 15) FOR x, i IN $default_profile] AS profile
               FROM valid, $templates)
     )
SELECT district_id, intervention, before.served_class AS baseline_class, after.served_class AS new_class,
       round(before.p_high, 4) AS baseline_high, round(after.p_high, 4) AS new_high,
       round(100 * (new_high - baseline_high), 2) AS delta_points, $impact AS impact
FROM $scored(changed) AS after JOIN $scored(valid) AS before USING (district_id)
