(SELECT * FROM (UNPIVOT $with_features($input) ON $factors, $derived INTO NAME feature VALUE value)
 WHERE isfinite(value))
