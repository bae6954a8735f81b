"""Counts and rates of incidents by time and area."""
