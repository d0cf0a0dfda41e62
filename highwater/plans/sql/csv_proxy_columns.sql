WITH given AS (SELECT file_name, target, unnest(header) AS column_name, generate_subscripts(header, 1) AS place
               FROM $headers),
     cells AS (SELECT file_name, unnest(numbers) AS x, generate_subscripts(numbers, 1) AS place, numbers[target] AS y
               FROM $data_lines WHERE well_formed)
SELECT file_name, column_name, count(x) AS n, $correlation AS correlation,
       coalesce(abs(correlation) >= 0.85, false) AS leaks
FROM given LEFT JOIN (FROM cells WHERE isfinite(x) AND isfinite(y)) USING (file_name, place)
WHERE place != target
GROUP BY file_name, column_name
