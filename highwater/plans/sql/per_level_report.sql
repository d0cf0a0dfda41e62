WITH cases AS (
    SELECT model_version, own.level, survey.level = own.level AS is_true, top_level = own.level AS is_guessed,
           p[code + 1] AS score
    FROM $scored_surveys AS survey, $levels AS own
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_version, level ORDER BY score)
                  + (count(*) OVER (PARTITION BY model_version, level, score) - 1) / 2 AS mid_rank
    FROM cases
)
SELECT model_version, level, count(*) FILTER (is_true) AS support, count(*) FILTER (is_guessed) AS predicted,
       coalesce(avg(is_true::INT) FILTER (is_guessed), 0) AS "precision",
       coalesce(avg(is_guessed::INT) FILTER (is_true), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
       (avg(mid_rank) FILTER (is_true) - (support + 1) / 2) / nullif(count(*) - support, 0) AS auc,
       avg(pow(score - is_true::INT, 2)) AS brier
FROM ranked
GROUP BY model_version, level
