WITH located AS (
    SELECT *, [list_position(header, name) FOR name IN names] || [target] AS places
    FROM $data_lines, (SELECT list(factor ORDER BY place) AS names FROM $factor_names)
),
judged AS (
    SELECT file_name, line_no,
           CASE WHEN NOT well_formed THEN 'MALFORMED'
                WHEN len([i FOR i IN places IF numbers[i] IS NULL AND NOT gaps[i]]) > 0 THEN 'NOT_NUMERIC'
                ELSE 'OK' END AS status,
           [numbers[i] FOR i IN places] AS parsed
    FROM located
)
SELECT file_name, line_no, status, $unpacked, profile[21] AS flood_probability
FROM (SELECT *, CASE WHEN status = 'OK' THEN parsed END AS profile FROM judged)
