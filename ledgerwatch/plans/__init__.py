"""Built-in jobs that run on a directory of input tables.

Every job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also
accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
