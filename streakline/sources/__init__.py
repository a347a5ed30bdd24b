"""Trip data sources: Parquet tables, incoming CSV files and message topics."""
