SELECT * FROM lake_curves
