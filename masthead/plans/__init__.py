"""Predefined queries of the form ``query(spark, data_dir)`` over a directory of recorded tables.

Each query passes :class:`masthead.sources.dataset.Dataset` tables to operators, jobs or streams.
Any output is written to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules
provide equivalent DuckDB SQL to verify the results independently.
"""
