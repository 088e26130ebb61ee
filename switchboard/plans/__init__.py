"""Jobs over a folder of stored tables: each reads what it needs and returns a DataFrame."""
