WITH lines AS (SELECT DISTINCT log_file, line_no, TRY_CAST(line AS JSON) AS record FROM service_log),
     records AS (
         SELECT TRY_CAST(rtrim(record ->> 'timestamp', 'Z') AS TIMESTAMP) AS logged_at,
                record ->> 'predicted_class' AS predicted_class,
                [CASE WHEN json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN x::DOUBLE END
                 FOR x IN json_extract(record, ['confidence', 'latency_ms'])] AS numbers
         FROM lines
         WHERE json_type(record, 'predicted_class') = 'VARCHAR'
           AND regexp_full_match(record ->> 'timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z')
     )
SELECT date_trunc('hour', logged_at) AS hour_start, predicted_class, count(*) AS predictions,
       avg(numbers[1]) AS mean_confidence, avg(numbers[2]) AS mean_latency_ms, max(numbers[2]) AS max_latency_ms
FROM records
WHERE logged_at IS NOT NULL
GROUP BY ALL
