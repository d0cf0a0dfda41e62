-- One row per stored model, with its terms as lists in feature order.
(SELECT model_version, bias_low, bias_medium, bias_high, list(terms ORDER BY place) AS terms,
        row_number() OVER (ORDER BY trained_at DESC, model_version DESC) = 1 AS is_current
 FROM model_registry JOIN model_terms AS terms USING (model_version) JOIN $feature_names USING (feature)
 GROUP BY model_version, trained_at, bias_low, bias_medium, bias_high)
