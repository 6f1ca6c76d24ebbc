"""Predefined reports and jobs that run on a directory of input tables.

Each is a function of ``(spark, data_dir)`` that returns its result. Jobs that also write tables
take an ``out_dir``, which defaults to a new directory in the shared scratch space.
Each module's ``*_sql`` counterpart provides DuckDB SQL reference queries for the tests to compare against.
"""
