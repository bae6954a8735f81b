"""Batch and streaming analytics over police incident records, on Apache Spark."""

__version__ = "0.1.0"
