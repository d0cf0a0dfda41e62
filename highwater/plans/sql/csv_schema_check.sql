WITH given AS (SELECT file_name, unnest(header) AS column_name, generate_subscripts(header, 1) AS position FROM $headers),
     expected AS (SELECT file_name, column_name, true AS is_expected
                  FROM $headers, (SELECT factor AS column_name FROM $factor_names UNION SELECT 'flood_probability')),
     counted AS (
         SELECT file_name, column_name, position, count(numbers[position]) AS numbers,
                count(*) FILTER (gaps[position]) AS gaps,
                count(*) FILTER (numbers[position] IS NULL AND NOT gaps[position]) AS texts
         FROM given LEFT JOIN (FROM $data_lines WHERE well_formed) USING (file_name)
         GROUP BY file_name, column_name, position
     )
SELECT file_name, column_name,
       CASE WHEN position IS NULL THEN 'MISSING' WHEN is_expected THEN 'OK'
            WHEN column_name IN ('aggregate_hazard_index', 'row_sum', 'row_mean', 'row_std', 'row_min', 'row_max')
                THEN 'FORBIDDEN'
            ELSE 'UNKNOWN' END AS status,
       position::INT AS position, numbers, gaps, texts, texts = 0 AS is_numeric
FROM counted FULL JOIN expected USING (file_name, column_name)
