"""Predefined jobs, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables defined in :mod:`tallyworks.sources.datasets`. Jobs write
any output to a new directory in the shared workspace. Each domain has three modules:

* ``jobs``: end-to-end workloads, from the input tables to the result;
* ``steps``: individual stages of those workloads, for inspecting intermediate results;
* ``sql``: equivalent DuckDB SQL queries, which the tests use as a reference for the jobs.
"""
