"""Reports and dashboard queries over the gold tables."""
