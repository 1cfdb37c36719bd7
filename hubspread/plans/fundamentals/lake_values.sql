SELECT * REPLACE (value::DOUBLE AS value) FROM lake_curves
