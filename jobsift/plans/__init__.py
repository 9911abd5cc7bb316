"""Jobs and reports, organised by subject area.

Each module provides reusable functions that operate on DataFrames and stored tables, plus an entry point
that takes `(spark, data_dir)` and runs the job on a dataset. Each package's `sql` module computes the
same results in DuckDB SQL as an independent check.
"""
