"""Trends in incident counts over time."""
