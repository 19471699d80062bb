"""Named queries: entry points that run each job and report on a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output use a new scratch
directory. Where a result can be expressed in SQL, a DuckDB statement of the same name is stored alongside
the query as an independent reference implementation; see :mod:`txguard.queries.catalog`.
"""
