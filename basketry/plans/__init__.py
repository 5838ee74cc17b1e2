"""The customer analyses: pure functions from DataFrames to a DataFrame."""
