WITH judged AS (
    SELECT percent, greatest(p_low, p_medium, p_high) >= percent / 100 AS is_answered, top_level = level AS is_right
    FROM $scored_surveys, range(30, 100, 5) AS floors(percent)
    WHERE is_current
)
SELECT percent::INT AS floor_percent, count(*) FILTER (is_answered) AS answered, avg(is_answered::INT) AS coverage,
       avg(is_right::INT) FILTER (is_answered) AS accuracy
FROM judged
GROUP BY percent
