[CASE WHEN isfinite(x) THEN x ELSE 5.0 END FOR x IN [$factors]]
