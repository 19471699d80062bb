"""Per-key sessionization based on an inactivity gap."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from txguard.functions.scalars import columns
from txguard.functions.times import period_index


def sessionize(
    df: DataFrame,
    key: str,
    time: str,
    gap: int,
    aggregates: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Return one row per session, in which a key's consecutive rows are at most ``gap`` microseconds apart.

    The result contains the key, ``started_at``, ``ended_at`` and the ``aggregates``, each given as a function
    (sum, min or max) and an expression.

    Rows in the same ``gap``-wide time bucket always share a session, so they are pre-aggregated before the
    shuffle and only the buckets are sorted. ``session_window`` would sort a hot key's rows in one task.
    """
    aggregates = {"started_at": ("min", time), "ended_at": ("max", time), **aggregates}
    window = f"OVER (PARTITION BY {key} ORDER BY _period)"
    is_same_session = (
        f"unix_micros(started_at) - unix_micros(lag(ended_at) {window}) <= {gap}L"
    )
    return (
        df.groupBy(key, *columns({"_period": period_index(time, gap)}))
        .agg(
            *columns(
                {
                    name: f"{function}({value})"
                    for name, (function, value) in aggregates.items()
                }
            )
        )
        .selectExpr("*", f"if({is_same_session}, 0, 1) AS _starts")
        .selectExpr("*", f"sum(_starts) {window} AS _session")
        .groupBy(key, "_session")
        .agg(
            *columns(
                {
                    name: f"{function}({name})"
                    for name, (function, _) in aggregates.items()
                }
            )
        )
        .drop("_session")
    )
