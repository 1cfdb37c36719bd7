-- The usable rows of the series table.
SELECT * FROM series WHERE NOT isnan(value)
