WITH best AS (FROM ($intervention_impact)
              QUALIFY row_number() OVER (PARTITION BY district_id ORDER BY new_high, intervention) = 1)
SELECT district_id, intervention, baseline_high, new_high,
       assets * share_lost * frequency * (baseline_high - new_high) AS avoided_loss,
       row_number() OVER (ORDER BY avoided_loss DESC, district_id) AS priority
FROM best JOIN $economic_inputs USING (district_id)
WHERE new_high < baseline_high
