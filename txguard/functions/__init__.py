"""Helpers for building Spark SQL expressions.

These helpers take and return SQL strings for use in ``selectExpr``, ``where`` and ``expr``. A payment
has about fifty derived columns. A SQL string needs one JVM call per column instead of one per
operator, which matters when a stream plans the same projection for every micro-batch.
None of the expressions depends on the session time zone or ANSI mode.
"""
