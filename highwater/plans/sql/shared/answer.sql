served_class, confidence, round(p_low, 4) AS p_low, round(p_medium, 4) AS p_medium, round(p_high, 4) AS p_high
