"""The bronze, silver and gold tables, each defined as a DataFrame transformation."""
