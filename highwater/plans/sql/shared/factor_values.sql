(SELECT * FROM (UNPIVOT $input ON $factors INTO NAME factor VALUE value) WHERE isfinite(value))
