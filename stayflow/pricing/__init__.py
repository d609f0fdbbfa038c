"""Rule-based price recommendations, peer group benchmarks and impact analysis."""
