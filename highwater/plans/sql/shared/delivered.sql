-- Every delivered line as a list of cells, null if a quote stays open.
(SELECT file_name, line_no, bare,
        CASE WHEN regexp_full_match(bare, '[^"]*("[^"]*"[^"]*)*') THEN [
            trim(CASE WHEN trim(field) LIKE '"%"' THEN replace(trim(field)[2:-2], '""', '"') ELSE field END)
            FOR field IN regexp_extract_all(bare || ',', '((?:"[^"]*"|[^,"])*),', 1)
        ] END AS cells
 FROM (SELECT *, trim(rtrim(ltrim(line, chr(65279)), chr(13))) AS bare FROM csv_lines))
