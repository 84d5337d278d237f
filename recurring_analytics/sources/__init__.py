"""Reading and writing tables: Parquet warehouse, CSV exports and JDBC."""
