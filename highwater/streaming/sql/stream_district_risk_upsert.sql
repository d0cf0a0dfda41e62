WITH newest AS (FROM $requests WHERE $in_range AND district_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY district_id ORDER BY request_time DESC, request_id DESC) = 1)
SELECT district_id, request_id, request_time, served_class, risk_score FROM $scored(newest)
