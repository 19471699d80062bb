"""Aggregate individual alerts into cases for fraud analysts to review."""

from pyspark.sql import DataFrame

from txguard.functions.scalars import (
    account_key,
    columns,
    finite_or_null,
    is_real_account,
)
from txguard.functions.times import HOUR, MINUTE, utc_date
from txguard.operators.components import connected_components, unique_links
from txguard.operators.reachability import find_reachable_edges
from txguard.operators.sessions import sessionize

QUEUE_INPUTS = ("indexed_at", "source_account", "amount")

_BETWEEN_REAL_ACCOUNTS = (
    f"{is_real_account('source_account')} AND {is_real_account('destination_account')}"
)


def sessionize_rule_hits(labelled: DataFrame, gap: int = 5 * MINUTE) -> DataFrame:
    """Return one row per session of an account's rule hits; inactivity longer than ``gap`` starts a new session."""
    hits = labelled.filter("rule_hit = 1").selectExpr(
        f"{account_key('source_account')} AS source_account",
        "event_ts",
        "row_id",
        "amount",
    )
    aggregations = {
        "first": ("min", "struct(event_ts, row_id)"),
        "n_hits": ("sum", "1L"),
        "amount_sum": ("sum", f"coalesce({finite_or_null('amount')}, 0D)"),
    }
    return sessionize(hits, "source_account", "event_ts", gap, aggregations).selectExpr(
        "first.row_id AS first_row_id",
        "source_account",
        "started_at",
        "ended_at",
        "n_hits",
        "amount_sum",
    )


def build_review_queue(banded: DataFrame, accounts_per_day: int = 20) -> DataFrame:
    """Rank the most suspicious accounts per arrival date, each with its highest-scoring payment."""
    agg_exprs = {
        "n_high": "count_if(band = 'HIGH')",
        "n_medium": "count_if(band = 'MEDIUM')",
        "max_score": "max(outlier_score)",
        "top_row_id": "min_by(row_id, struct(-outlier_score, row_id))",
        "flagged_amount": "coalesce(sum(amount), 0D)",
    }
    rank = "row_number() OVER (PARTITION BY arrival_date ORDER BY n_high DESC, max_score DESC, top_row_id)"
    return (
        banded.filter(f"is_anomaly AND {is_real_account('source_account')}")
        .groupBy(*columns({"arrival_date": utc_date("indexed_at")}), "source_account")
        .agg(*columns(agg_exprs))
        .selectExpr("arrival_date", f"{rank} AS rank_no", "source_account", *agg_exprs)
        .filter(f"rank_no <= {accounts_per_day}")
    )


def find_linked_accounts(labelled: DataFrame) -> DataFrame:
    """Group accounts into connected components, treating payments with rule hits as undirected edges."""
    flagged = labelled.filter(f"rule_hit = 1 AND {_BETWEEN_REAL_ACCOUNTS}")
    return connected_components(
        unique_links(flagged, "source_account", "destination_account")
    ).selectExpr(
        "node AS account_no",
        "lowest AS group_account",
        "size AS group_size",
        "degree AS n_neighbours",
    )


def trace_funds(
    labelled: DataFrame, start_condition: str = "hit_amt_sum_2min", max_wait: int = HOUR
) -> DataFrame:
    """Trace funds downstream from the payments that match ``start_condition``.

    A payment extends the trace if its payer received a traced payment at most ``max_wait`` earlier.
    """
    edges = labelled.filter(
        f"event_ts IS NOT NULL AND {_BETWEEN_REAL_ACCOUNTS}"
    ).selectExpr(
        "row_id AS id",
        "source_account AS source",
        "destination_account AS target",
        "unix_micros(event_ts) AS at",
        f"{start_condition} AS is_start",
    )
    return find_reachable_edges(edges, max_wait).selectExpr(
        "id AS row_id",
        "source AS source_account",
        "target AS destination_account",
        "timestamp_micros(at) AS event_ts",
        "hops",
        "origin AS origin_row_id",
    )
