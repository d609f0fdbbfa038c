"""Data quality checks for the source tables and row reconciliation from source to gold."""
