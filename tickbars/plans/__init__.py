"""Batch jobs and analyses.

Each module exposes two interfaces: functions over DataFrames and paths, and predefined queries
``name(spark, data_dir)`` that run with the default settings on a directory of tables.
A ``.sql`` file next to a module holds the plain SQL reference implementation used by the tests.
"""
