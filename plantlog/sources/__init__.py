"""Reading and writing the historian's tables as Parquet."""
