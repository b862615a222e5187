"""Domain-specific transformations from source DataFrames to result DataFrames."""
