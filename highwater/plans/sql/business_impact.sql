SELECT district_id, p_high, assets * share_lost * frequency * (1 + p_high) AS annual_loss,
       annual_loss - annual_loss * share_saved AS mitigated_loss, annual_loss * share_saved AS annual_savings,
       annual_savings * annuity AS npv, CASE WHEN annual_savings > 0 THEN cost / annual_savings END AS payback_years,
       CASE WHEN annual_savings > 0 THEN 100 * (annual_savings * years - cost) / nullif(cost, 0) END AS roi_percent,
       list_where(['NPV', 'PAYBACK'], [npv <= cost, payback_years IS NULL OR payback_years > years]) AS reasons,
       len(reasons) = 0 AS deploy
FROM $economic_inputs
