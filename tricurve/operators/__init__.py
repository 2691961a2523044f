"""Domain-agnostic operators. Each takes DataFrames and returns one, with no logic specific to stocks or articles."""
