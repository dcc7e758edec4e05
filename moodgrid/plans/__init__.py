"""Batch jobs and reports; each takes ``(spark, data_dir)`` and returns a DataFrame."""
