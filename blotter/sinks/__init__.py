"""Atomic writers that allow a job to be safely stopped and rerun."""
