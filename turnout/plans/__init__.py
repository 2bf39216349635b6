"""Batch jobs, grouped by domain.

A job is a function of ``(spark, data_dir)`` that reads its input tables and returns its result. Jobs that also
write files take ``output_dir``. The transformation logic is a separate function from DataFrames to a DataFrame,
defined just above the job. Each module's ``_sql`` counterpart is a straightforward reference implementation in
DuckDB SQL, and the tests compare the two.
"""
