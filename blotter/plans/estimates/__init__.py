"""Sketches and samples for queries where an exact result is not worth the cost."""
