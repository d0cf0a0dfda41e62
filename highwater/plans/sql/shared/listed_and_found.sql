(SELECT folder, file_name, expected, sha256(content) AS actual, octet_length(content) AS size_bytes
 FROM (FROM artifacts WHERE file_name != 'checksums.json')
 FULL JOIN (SELECT folder, key AS file_name, arg_max(value, id) ->> '$' AS expected
            FROM $manifests, json_each(document) GROUP BY folder, key) USING (folder, file_name))
