(SELECT request_id, $level AS actual
 FROM outcomes
 WHERE isfinite(flood_probability)
 QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reported_at DESC, flood_probability DESC) = 1)
