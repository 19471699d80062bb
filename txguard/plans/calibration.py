"""Evaluate the anomaly score against the rule labels at every possible threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.functions.scalars import columns
from txguard.operators.running import RunningAggregate, with_running_aggregates

# Scores are between 0 and 1 with nine decimal places, so a slice has at most 100,000 distinct scores.
_SCORE_SLICE = "floor(threshold * 10000)"


def curve(scored: DataFrame, n_positive: int) -> DataFrame:
    """Compute precision, recall and F1 per distinct ``outlier_score``, given the count of rows with ``rule_hit`` 1."""
    score_counts = scored.groupBy(*columns({"threshold": "outlier_score"})).agg(
        *columns({"n_rows": "count(*)", "n_hits": "sum(rule_hit)"})
    )
    sums_above = [
        RunningAggregate(f"{count_col}_above", "sum", count_col, backward=True)
        for count_col in ("n_rows", "n_hits")
    ]
    return (
        with_running_aggregates(
            score_counts, [], ["threshold"], sums_above, _SCORE_SLICE
        )
        .selectExpr(
            "n_rows + coalesce(n_rows_above, 0) AS n_flagged",
            "threshold",
            "n_hits + coalesce(n_hits_above, 0) AS n_true",
        )
        .selectExpr(
            "*",
            "n_true / n_flagged AS precision_value",
            f"try_divide(n_true, {n_positive}L) AS recall_value",
        )
        .selectExpr(
            "*",
            "2 * precision_value * recall_value / (precision_value + recall_value + 1e-12D) AS f1",
        )
    )


def find_best_f1_point(points: DataFrame, n_positive: int) -> DataFrame:
    """Return the curve point with the highest F1, breaking ties by the lowest threshold.

    F1 is proportional to a ratio of two counts. At hundreds of millions of rows, double precision cannot
    distinguish all such ratios, so apparent ties are compared to 36 digits using long division.
    """
    divisor = f"(n_flagged + {n_positive}L)"
    scale = f"{10**18}BD"
    ratio_exprs = [
        f"n_true / {divisor}",
        f"n_true * {scale} div {divisor}",
        f"bigint(n_true * {scale} % {divisor}) * {scale} div {divisor}",
    ]
    return points.orderBy(
        *(F.expr(expr).desc() for expr in ratio_exprs), "threshold"
    ).limit(1)
