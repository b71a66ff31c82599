"""Reports over sessions, hits and the catalog, each a function from DataFrames to a DataFrame."""
