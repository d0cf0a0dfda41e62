SELECT *, CASE WHEN actual IS NULL THEN 'FILE_MISSING'
               WHEN folder NOT IN (SELECT folder FROM $manifests) THEN 'MANIFEST_MISSING'
               WHEN expected IS NULL OR expected = '' THEN 'UNREGISTERED'
               WHEN expected != actual THEN 'MISMATCH' ELSE 'OK' END AS status
FROM $listed_and_found
WHERE file_name != 'checksums.json'
