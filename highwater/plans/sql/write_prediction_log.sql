-- The cast to text gives the plain decimal form for ratings of 0.0001 and above.
WITH valid AS (FROM $requests WHERE $in_range),
     inputs AS (SELECT request_id, string_agg('"' || factor || '": ' || abs(value), ', ' ORDER BY factor) AS members
                FROM $factor_values(valid) GROUP BY request_id)
SELECT request_id, sha256(concat('{', members, '}'))[:16] AS input_hash, served_class AS predicted_class, confidence,
       if(served_class = 'UNCERTAIN', 'UNCERTAIN', 'PREDICTED') AS decision
FROM $scored(valid) LEFT JOIN inputs USING (request_id)
