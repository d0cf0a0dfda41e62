-- Rows with a JSON `document`, judged against the closed request schema.
(WITH members AS (
     SELECT call_id, position, key, arg_max(type, id) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
            TRY_CAST(arg_max(value, id) AS DOUBLE) AS number
     FROM (FROM $input WHERE json_type(document) = 'OBJECT'), json_each(document)
     GROUP BY call_id, position, key
 ),
 expected AS (SELECT call_id, position, factor AS key, place FROM $input, $factor_names),
 findings AS (
     SELECT call_id, position, list(number ORDER BY place) FILTER (place IS NOT NULL) AS profile,
            arg_min(key, place) FILTER (is_number IS NULL) AS absent, min(key) FILTER (place IS NULL) AS extra,
            arg_min(key, place) FILTER (NOT is_number) AS untyped,
            arg_min(key, place) FILTER (number < 0 OR number > 15) AS off_scale
     FROM expected FULL JOIN members USING (call_id, position, key)
     GROUP BY call_id, position
 )
 SELECT call_id, position, $unpacked,
        CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'MALFORMED'
             WHEN absent IS NOT NULL THEN 'MISSING_FIELD' WHEN extra IS NOT NULL THEN 'UNKNOWN_FIELD'
             WHEN untyped IS NOT NULL THEN 'NOT_NUMERIC' WHEN off_scale IS NOT NULL THEN 'OUT_OF_RANGE'
             ELSE 'OK' END AS status,
        CASE WHEN status != 'MALFORMED' THEN coalesce(absent, extra, untyped, off_scale) END AS field
 FROM $input JOIN findings USING (call_id, position))
