SELECT *, row_number() OVER (ORDER BY round(f1_weighted, 4) DESC, model_version)::INT AS rank
FROM (SELECT model_version, sum(support)::BIGINT AS n, sum(support * recall) / n AS accuracy,
             sum(support * f1) / n AS f1_weighted, avg(f1) FILTER (support + predicted > 0) AS f1_macro,
             CASE WHEN count(auc) = 3 THEN avg(auc) END AS roc_auc, sum(brier) AS brier
      FROM ($per_level_report) GROUP BY model_version)
