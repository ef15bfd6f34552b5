"""Sources and sinks: Parquet inputs, CSV, JDBC, published tables and scratch space."""
