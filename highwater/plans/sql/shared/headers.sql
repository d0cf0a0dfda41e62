(SELECT file_name, cells AS header, coalesce(list_position(cells, 'flood_probability'), len(cells)) AS target
 FROM $delivered WHERE line_no = 1)
