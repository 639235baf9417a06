"""Batch jobs. Each job is a function that takes a SparkSession and an input directory and returns its main result.

Jobs that also write files accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
