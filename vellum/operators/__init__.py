"""DataFrame operators, one module per family. Each takes and returns DataFrames."""
