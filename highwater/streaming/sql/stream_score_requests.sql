WITH valid AS (FROM $requests WHERE $in_range)
SELECT request_id, district_id, request_time, model_version, $answer FROM $scored(valid)
