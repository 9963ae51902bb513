"""Named queries: functions of ``(spark, data_dir)`` that run one job or report on a data directory.

Queries that write output use a new scratch directory and return the data read back from it.
Where a result can be expressed in plain SQL, a ``<QUERY>_SQL`` constant next to the query provides
an independent DuckDB reference implementation that the tests compare against. It is written to be
easy to verify on small tables, often by brute force, and is never run by a job.
"""
