"""Batch jobs. Each job takes a SparkSession and an archive path, and returns its result as a DataFrame.

Jobs that write tables also take an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``.
"""
