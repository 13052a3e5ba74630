"""Job entry points: `plan(spark, data_dir)` runs a job on a dataset and returns its result.

Each plan creates the tables, topics and checkpoints its job needs in a new lake under
`spark.checkpoint.dir`. They are not cleaned up, because the returned DataFrame reads from them.
Where the result can be expressed in SQL, a constant next to the plan holds a DuckDB reference
query, and the tests compare the two results.
"""
