"""Spatial clustering of incidents by block and street."""
