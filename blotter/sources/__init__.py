"""Readers and decoders. All decoders accept both batch and streaming DataFrames."""
