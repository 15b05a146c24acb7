"""Table readers and writers for CSV files, databases and Parquet directories."""
