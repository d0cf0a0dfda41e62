WITH swept AS (
    SELECT percent::INT AS threshold_percent, count(*) FILTER (p_high >= percent / 100) AS flagged,
           count(*) FILTER (p_high >= percent / 100 AND level = 'High') AS hits,
           coalesce(hits / nullif(flagged, 0), 0) AS "precision",
           coalesce(hits / nullif(count(*) FILTER (level = 'High'), 0), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
    FROM $scored_surveys, range(10, 90, 5) AS thresholds(percent)
    WHERE is_current
    GROUP BY percent
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, if(f1 = 0, abs(threshold_percent - 50), threshold_percent)) = 1 AS is_best
FROM swept
