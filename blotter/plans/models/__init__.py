"""Models fitted to the incident archive."""
