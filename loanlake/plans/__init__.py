"""Batch jobs.

Each job is a function ``(spark, data_dir, ...) -> DataFrame``. Jobs that write data accept an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
