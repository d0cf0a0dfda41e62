WITH calls AS (SELECT DISTINCT call_id, 0 AS position, TRY_CAST(body AS JSON) AS document
               FROM api_calls WHERE endpoint = '/predict'),
     checked AS MATERIALIZED $checked_profiles(calls),
     valid AS (SELECT call_id, $factors FROM checked WHERE status = 'OK')
SELECT call_id, status, field, model_version, $answer FROM checked LEFT JOIN $scored(valid) USING (call_id)
