-- The horizons with their label distance and curve length.
SELECT * FROM (VALUES ('short', 5, 10), ('medium', 20, 100), ('long', 60, 150)) AS h (horizon, label_rows, curve_rows)
