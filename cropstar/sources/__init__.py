"""Data sources and sinks: extracts, CSV deliveries, Parquet tables and the warehouse."""
