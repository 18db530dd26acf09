"""End-to-end jobs over a data folder: each takes (spark, data folder) and returns a DataFrame."""
