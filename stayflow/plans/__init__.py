"""The daily refresh: table definitions, build order and failure recovery."""
