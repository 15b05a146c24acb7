"""Data lake transformations, as functions from DataFrames to a DataFrame. They write no tables."""
