"""Reports over the operational tables, as functions from DataFrames to a DataFrame."""
