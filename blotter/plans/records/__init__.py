"""Loading, merging and publishing incident records."""
