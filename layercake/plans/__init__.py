"""Jobs: each takes (spark, root) with root a folder of Parquet tables, and returns a DataFrame."""
