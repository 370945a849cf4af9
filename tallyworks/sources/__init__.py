"""Input table schemas and their Parquet and CSV sources."""
