SELECT folder, file_name, coalesce(actual, expected) AS sha256,
       CASE WHEN actual IS NULL THEN 'KEPT' WHEN expected IS NULL THEN 'ADDED'
            WHEN expected = actual THEN 'UNCHANGED' ELSE 'UPDATED' END AS change
FROM $listed_and_found
