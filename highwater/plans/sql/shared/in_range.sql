(len([x FOR x IN [$factors] IF NOT isnan(x) AND (x < 0 OR x > 15)]) = 0)
