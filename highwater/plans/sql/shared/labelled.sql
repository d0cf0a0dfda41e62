(SELECT *, $level AS level FROM surveys WHERE isfinite(flood_probability))
