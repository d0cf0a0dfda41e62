WITH steps AS (
    SELECT district_id, list(deltas ORDER BY step) AS moves
    FROM (SELECT district_id, unnest(planned) AS intervention, generate_subscripts(planned, 1) AS step FROM districts)
    JOIN $templates USING (intervention)
    GROUP BY district_id
),
changed AS MATERIALIZED (
    SELECT district_id, applied, skipped, $unpacked
    FROM (SELECT district_id, coalesce(len(moves), 0)::INT AS applied,
                 (coalesce(len(planned), 0) - applied)::INT AS skipped,
                 [list_reduce(list_prepend(start, [move[i] FOR move IN coalesce(moves, [])]),
                              lambda rating, delta: least(greatest(rating + delta, 0), 15))
                  FOR start, i IN $default_profile] AS profile
          FROM districts LEFT JOIN steps USING (district_id) WHERE $in_range)
)
SELECT changed.*, served_class, round(p_high, 4) AS p_high FROM changed JOIN $scored(changed) USING (district_id)
