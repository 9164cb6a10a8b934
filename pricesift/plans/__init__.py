"""Predefined queries over a data directory that stores each input table as ``<table>.parquet``.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job give it a new output path
in the cluster's shared scratch directory.
"""
