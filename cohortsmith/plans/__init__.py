"""Batch jobs for the hip and knee registry.

Each job takes a SparkSession, the source data directory and a ``config``, and returns a DataFrame.
Jobs that write tables also accept an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
