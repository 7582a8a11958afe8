"""Column-level helpers shared by the operators (all return Spark Columns)."""
