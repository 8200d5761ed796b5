"""Data sources and sinks: CSV drops, Parquet tables, the catalog and relational databases."""
