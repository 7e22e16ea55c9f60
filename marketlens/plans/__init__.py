"""Runnable jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that also write tables take an `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`.
"""
