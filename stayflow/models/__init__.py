"""Models trained on marketplace data, as counterparts to the fixed pricing rules."""
