"""Spark jobs, one module per domain. Each defines its transformations, then the plans that read, transform and write.

A plan is a function of (spark, data_dir). Plans that write output also take an `out_dir`, which defaults to a new
directory under spark.checkpoint.dir. A .sql file named after a plan holds the equivalent DuckDB query for the tests.
"""
