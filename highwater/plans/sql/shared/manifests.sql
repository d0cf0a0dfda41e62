(SELECT folder, document
 FROM (SELECT folder, TRY_CAST(try(decode(content)) AS JSON) AS document
       FROM artifacts WHERE file_name = 'checksums.json')
 WHERE json_type(document) = 'OBJECT' AND len([x FOR x IN json_type(document, '$.*') IF x != 'VARCHAR']) = 0)
