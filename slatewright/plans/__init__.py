"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that write tables also take `warehouse`, the root directory of the output tables. If it is
omitted, they write to a new directory under `spark.checkpoint.dir`.
"""
