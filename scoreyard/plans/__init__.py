"""Named end-to-end pipelines over a directory of tables, each a function of `(spark, tables)`.

A plan runs a job against the stored tables and released models, and returns its result. All output
is written to a new run directory under `spark.checkpoint.dir`. A streaming plan replays the stored
message log through the live job and returns its published output once the backlog is processed.

Each module has a companion `<module>_sql.py` that reproduces the exact results in plain DuckDB SQL.
"""
