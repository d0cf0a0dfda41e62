WITH counts AS (
    SELECT own.level, round(p[code + 1] * 1e6)::INT AS score_ppm, count(*) FILTER (survey.level = own.level) AS members,
           count(*) FILTER (survey.level != own.level) AS others
    FROM $scored_surveys AS survey, $levels AS own WHERE is_current GROUP BY ALL
),
points AS (
    SELECT level, score_ppm, (sum(members) OVER higher)::BIGINT AS true_positives,
           (sum(others) OVER higher)::BIGINT AS false_positives,
           true_positives / nullif(sum(members) OVER (PARTITION BY level), 0) AS tpr,
           false_positives / nullif(sum(others) OVER (PARTITION BY level), 0) AS fpr
    FROM counts WINDOW higher AS (PARTITION BY level ORDER BY score_ppm DESC)
),
strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER higher) * (tpr + lag(tpr, 1, 0) OVER higher) / 2 AS area
    FROM points WINDOW higher AS (PARTITION BY level ORDER BY score_ppm DESC)
)
SELECT * EXCLUDE (area), sum(area) OVER (PARTITION BY level) AS auc FROM strips
