"""Approximate aggregations using mergeable sketches with bounded memory."""
