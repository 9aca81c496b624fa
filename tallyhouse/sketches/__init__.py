"""Approximate aggregates with documented error, using fixed-size sketches mergeable across tasks and months."""
