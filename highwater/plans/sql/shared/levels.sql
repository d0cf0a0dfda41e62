(SELECT * FROM (VALUES ('Low', 0), ('Medium', 1), ('High', 2)) AS levels(level, code))
