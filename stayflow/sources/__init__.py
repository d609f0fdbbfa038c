"""I/O for raw source tables, intermediate tables and results."""
