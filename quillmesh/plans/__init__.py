"""Batch jobs and queries, one module per domain.

A query takes ``(spark, data_dir)``, reads the Parquet tables in ``data_dir`` and returns a
DataFrame. A job (``run_*`` or ``load_*``) takes the paths of raw files and writes its output.
The ``*_sql`` modules hold DuckDB SQL versions of the exact queries, used as references in tests.
"""
