"""Batch jobs.

A job is a function of ``(spark, data_dir)`` that reads tables from a dataset directory. It is defined alongside
the transformation it runs, which takes DataFrames. Jobs that write data take an ``output`` directory, which
defaults to a new directory under the shared directory.
"""
