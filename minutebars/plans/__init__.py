"""Jobs over a folder of stored tables: each takes (spark, data_dir) and returns a DataFrame."""
