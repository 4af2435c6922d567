"""Batch jobs, organised by domain.

Each module provides DataFrame transformations, and jobs that take ``(spark, data_dir)``,
read the input tables and return the result. Jobs that also write output accept an ``out_dir``, which
defaults to a new folder under ``spark.checkpoint.dir``. The ``.sql`` files contain equivalent reference
queries that the tests validate the jobs against.
"""
