"""Predefined jobs that run on a data directory, each called as ``job(spark, data_dir)``.

Every job processes all contests at once and returns a DataFrame. Jobs that also write tables
accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

A *race* is one scenario of one contest, and a *series* is one candidate in one race.
"""
