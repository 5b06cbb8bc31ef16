"""Standard queries that run on a directory of Parquet tables.

Each query takes ``(spark, data_dir)``, returns a DataFrame, and is defined in its package's ``queries`` module.
Queries that write also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
If a query can be expressed in plain SQL, a reference SQL file with the same name is stored alongside it, and the
tests check that the results match.
"""
