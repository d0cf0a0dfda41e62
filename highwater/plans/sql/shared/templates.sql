-- Each intervention's deltas as a list in factor order.
(SELECT intervention, list(coalesce(delta, 0) ORDER BY place) AS deltas
 FROM (SELECT DISTINCT intervention, factor AS feature, place FROM interventions, $factor_names)
 LEFT JOIN interventions USING (intervention, feature)
 GROUP BY intervention)
