"""Approximate aggregations using fixed-size, mergeable sketches with documented error bounds."""
