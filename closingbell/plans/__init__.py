"""Jobs over a data folder: each takes (spark, base_dir) and returns a DataFrame."""
