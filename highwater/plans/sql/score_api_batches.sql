WITH calls AS (
    SELECT call_id, CASE WHEN json_type(items) = 'ARRAY' THEN json_extract(items, '$[*]') END AS documents
    FROM (SELECT call_id, arg_max(value, id) FILTER (key = 'predictions') AS items
          FROM api_calls LEFT JOIN json_each(TRY_CAST(body AS JSON)) ON true
          WHERE endpoint = '/predict/batch' GROUP BY call_id)
),
items AS (SELECT call_id, unnest(documents) AS document, generate_subscripts(documents, 1) AS position
          FROM calls WHERE len(documents) <= 100),
checked AS MATERIALIZED $checked_profiles(items),
judged AS (
    SELECT call_id, len(documents)::INT AS item_count, first_invalid,
           CASE WHEN documents IS NULL THEN 'MALFORMED' WHEN item_count NOT BETWEEN 1 AND 100 THEN 'BAD_SIZE'
                WHEN first_invalid IS NOT NULL THEN 'INVALID_ITEM' ELSE 'OK' END AS status
    FROM calls
    LEFT JOIN (SELECT call_id, min(position)::INT AS first_invalid FROM checked WHERE status != 'OK' GROUP BY call_id)
        USING (call_id)
),
valid AS (SELECT call_id, position, $factors FROM checked SEMI JOIN (FROM judged WHERE status = 'OK') USING (call_id))
SELECT call_id, coalesce(position, 0)::INT AS position, status, item_count, first_invalid, $answer
FROM judged LEFT JOIN $scored(valid) USING (call_id)
