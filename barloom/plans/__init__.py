"""Queries: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder holding the landed tables as ``<name>.parquet``.
"""
