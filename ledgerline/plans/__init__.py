"""Reports, checks and pipelines, each a function from DataFrames to a DataFrame."""
