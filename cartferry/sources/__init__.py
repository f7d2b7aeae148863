"""Data sources and storage: extracts, the live database and persisted tables."""
