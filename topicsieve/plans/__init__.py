"""Predefined entry points that run each job against a dataset directory.

A plan is a function that takes `(spark, data_dir)`. It loads the dataset's tables, runs a job with
its working files in the shared directory, and returns the job's output. Where the result can be
expressed in SQL, an equivalent DuckDB query is defined next to the plan as a reference for tests.
"""
