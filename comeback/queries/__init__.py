"""The retailer's standard jobs, ready to run on a directory of its Parquet tables.

Each job is a function of ``(spark, data_dir)`` that calls an operator or plan with fixed parameters
and returns a DataFrame. Jobs that write output use a new directory under ``spark.checkpoint.dir``.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the function provides a
straightforward reference query in DuckDB's dialect. The tests check that the two results match.
"""
