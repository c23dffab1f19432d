"""DataFrame operators: each takes DataFrames and returns a lazy DataFrame."""
