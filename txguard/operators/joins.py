"""Semi-joins, anti-joins and lookup joins for large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txguard.operators.hot_keys import (
    compute_task_count,
    find_hot_keys,
    fits_in_one_task,
    spread,
)
from txguard.storage.scratch import materialize

# Salt buckets are hash-partitioned across tasks, so they must be small to balance the load.
_SHARES_PER_TASK = 16


def matching(rows: DataFrame, wanted: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose join key occurs in ``wanted``, using a left semi-join.

    The distinct keys are materialised first so that Spark knows their size and can broadcast a small set.
    Otherwise it can apply skew join optimisation, which it skips when one side comes directly from an aggregation.
    """
    return rows.join(
        materialize(wanted.select(*key).distinct(), "keys"), list(key), "left_semi"
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    n_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Shuffle hash join ``rows`` with ``lookup_df``, which has about one row per key and at most ``n_rows`` rows.

    Each task holds a bounded partition of the lookup table and streams ``rows``, so neither side is sorted or spilled.
    """
    return spread(rows, n_rows, *key).join(
        spread(lookup_df, n_rows, *key).hint("shuffle_hash"), list(key), how
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    n_rows: int,
    how: str = "inner",
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`lookup_join` for up to ``n_rows`` distinct rows whose join key may be arbitrarily skewed.

    Hot keys are salted, and the matching lookup row is replicated for each salt value. Hot keys are detected
    in ``rows`` or, if that is expensive to scan twice, in ``sampled``, which must have the same keys.
    """
    if fits_in_one_task(n_rows):
        return rows.join(lookup_df, key, how)
    n_salts = compute_task_count(rows.sparkSession, n_rows * _SHARES_PER_TASK)
    hot_keys = find_hot_keys(
        rows if sampled is None else sampled, n_rows, key, [], n_salts
    )
    if hot_keys is None:
        return lookup_join(rows, lookup_df, [key], n_rows, how)
    n_salts_expr = f"if({hot_keys.include(key)}, {n_salts}, 1)"
    salted_df = rows.selectExpr("*", f"pmod(hash(*), {n_salts_expr}) AS _share")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {n_salts_expr} - 1)) AS _share"
    )
    return lookup_join(salted_df, replicated_df, [key, "_share"], n_rows, how).drop(
        "_share"
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Apply a ``left_semi`` or ``left_anti`` join on all columns of a materialised ``keys_df``, without sorting."""
    n_keys = keys_df.count()
    if fits_in_one_task(n_keys):
        return rows.join(keys_df.hint("broadcast"), keys_df.columns, how)
    return lookup_join(rows, keys_df, keys_df.columns, n_keys, how)
