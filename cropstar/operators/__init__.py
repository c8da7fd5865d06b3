"""DataFrame operators for cleaning records, building the star schema and maintaining its integrity."""
