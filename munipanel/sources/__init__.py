"""I/O for the source catalog, stored tables, CSV files and shared scratch space."""
