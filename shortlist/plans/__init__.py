"""Runnable jobs.

A plan takes ``(spark, data_dir)``, reads its tables from that directory and returns a DataFrame.
Plans that also write files take an optional ``out_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. The ``*_sql`` modules are independent reference implementations
in DuckDB SQL, and the tests compare the results of the two.
"""
