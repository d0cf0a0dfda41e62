(SELECT file_name, line_no, header, target, coalesce(len(cells) = len(header), false) AS well_formed,
        [cell IN ('', 'NA', 'NaN') FOR cell IN cells] AS gaps,
        [CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?inf')
              THEN TRY_CAST(cell AS DOUBLE) END FOR cell IN cells] AS numbers
 FROM $delivered JOIN $headers USING (file_name)
 WHERE line_no > 1 AND bare != '' AND cells IS DISTINCT FROM header)
