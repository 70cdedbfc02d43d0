"""Complete jobs of (spark, data_dir), with DuckDB reference SQL beside them."""
