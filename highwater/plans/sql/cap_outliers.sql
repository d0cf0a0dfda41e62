WITH caps AS (
    SELECT list(cap ORDER BY place) AS caps
    FROM $factor_names
    LEFT JOIN (SELECT factor, quantile_cont(value, [0.01, 0.99]) AS cap FROM $factor_values(surveys) GROUP BY factor)
        USING (factor)
)
SELECT request_id, $unpacked, len([x FOR x, i IN profile IF x != raw[i]])::INT AS capped
FROM (SELECT request_id, [$factors] AS raw,
             [CASE WHEN NOT isnan(x) THEN least(greatest(x, caps[i][1]), caps[i][2]) END FOR x, i IN [$factors]]
                 AS profile
      FROM $requests, caps)
