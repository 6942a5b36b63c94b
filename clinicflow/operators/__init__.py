"""Pure DataFrame jobs: each takes DataFrames (and a clock or parameters) and returns a DataFrame."""
