"""Storage for results: Parquet directories, published atomically through small pointer files."""
