"""DataFrame operators: each takes DataFrames (and column names) and returns
a DataFrame, so they compose into one plan with ``df.transform``."""
