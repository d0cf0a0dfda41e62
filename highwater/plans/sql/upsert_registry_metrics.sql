SELECT model_version, model_name, trained_at, is_current,
       [term.feature FOR term IN terms IF term.weight_low != 0 OR term.weight_medium != 0 OR term.weight_high != 0]
           AS features_used,
       CASE WHEN is_current THEN round(accuracy, 4) END AS test_accuracy,
       CASE WHEN is_current THEN round(f1_weighted, 4) END AS test_f1_weighted,
       CASE WHEN is_current THEN round(roc_auc, 4) END AS test_roc_auc,
       CASE WHEN is_current THEN round(brier, 4) END AS test_brier
FROM model_registry JOIN $models USING (model_version) JOIN ($evaluate_models) USING (model_version)
