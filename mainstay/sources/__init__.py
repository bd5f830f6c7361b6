"""I/O for source tables, delivered CSV files, catalog layers and shared storage."""
