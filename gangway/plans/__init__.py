"""Predefined jobs that run on a directory of passenger tables.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output also accept
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Where an exact result
can be specified, the matching `*_sql` module provides a reference query in DuckDB SQL, and the
tests compare the two.
"""
