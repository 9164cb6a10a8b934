"""Structured Streaming jobs. Each watches a folder for new Parquet files and incrementally updates an output table."""
