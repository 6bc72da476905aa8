"""Batch and streaming jobs over a folder of tables.

Every job takes a SparkSession and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that produce a
table write it below the session's work folder (``spark.checkpoint.dir``)
and return it read back.
"""
