"""Data quality checks and audits for deliveries, ingestion output and the warehouse."""
