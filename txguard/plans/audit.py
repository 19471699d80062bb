"""Audit jobs: export a run's tables to CSV and reconcile scored payments against indexed payments."""

from pyspark.sql import DataFrame

from txguard.functions.scalars import columns, finite_or_null, quoted
from txguard.models.isolation import AnomalyModel
from txguard.models.stores import ModelStore
from txguard.plans.features import as_received_exprs, engineer_features
from txguard.plans.history import VERDICT_COLUMNS, ScoredHistory
from txguard.plans.ingest import HAS_ID
from txguard.plans.rules import with_rule_hits
from txguard.session import run_concurrently
from txguard.storage.scratch import materialize, scratch_scope
from txguard.storage.tables import VersionedTable

# Two amounts match if they are within half a cent of each other.
_TOLERANCE = 0.005
_ACCOUNT_COLUMNS = ("source_account", "destination_account")


@scratch_scope()
def export_run(
    payments: DataFrame, model: AnomalyModel, store: ModelStore
) -> tuple[VersionedTable, VersionedTable]:
    """Write the scored payments and their engineered features as two CSV tables in the model version's ``export``.

    All values round-trip, except that empty strings and nulls both become empty fields. The tables are published
    together, replacing this version's previous export. Both are derived from the same scratch table.
    """
    output_dir = store.begin(model.version, "export")
    payments = payments.drop(*VERDICT_COLUMNS)
    features = engineer_features(payments, payments.columns)
    raw_scores = model.with_raw_score(with_rule_hits(features))
    run_df = materialize(
        raw_scores.select(
            *map(quoted, dict.fromkeys([*features.columns, "rule_hit", "raw_score"]))
        ),
        "run",
    )
    scored_table, features_table = (
        VersionedTable(store.spark, output_dir / name)
        for name in ("scored", "features")
    )

    def write_scored() -> None:
        banded = ScoredHistory(run_df, model.version).banded()
        scored_table.replace(
            banded.selectExpr(*as_received_exprs(payments.columns), *VERDICT_COLUMNS),
            "csv",
        )

    def write_features() -> None:
        features_table.replace(
            run_df.select(*map(quoted, features.columns)).drop("as_received"), "csv"
        )

    run_concurrently(store.spark, write_scored, write_features)
    store.complete(model.version, "export", output_dir)
    return scored_table, features_table


def reconcile(indexed: DataFrame, scored: DataFrame) -> DataFrame:
    """Compare the latest records per ``transfer_id``; ``finding`` is unscored, not_indexed, differs or agrees.

    Both sides go through a single aggregation, so duplicates of a payment are combined before the shuffle.
    """
    compared_fields = (
        f"{finite_or_null('amount')} AS amount, {', '.join(_ACCOUNT_COLUMNS)}"
    )
    versions = indexed.selectExpr(
        "transfer_id", f"struct(row_id, {compared_fields}) AS indexed"
    ).unionByName(
        scored.selectExpr(
            "transfer_id",
            f"struct(received_at, request_id, doc_no, {compared_fields}, band) AS scored",
        ),
        allowMissingColumns=True,
    )
    count_exprs = {"n_indexed": "count(indexed)", "n_scored": "count(scored)"}
    latest_exprs = {"indexed": "max(indexed)", "scored": "max(scored)"}
    amounts_match = f"(indexed.amount <=> scored.amount OR abs(indexed.amount - scored.amount) <= {_TOLERANCE}D)"
    records_match = " AND ".join(
        [
            amounts_match,
            *(f"indexed.{name} <=> scored.{name}" for name in _ACCOUNT_COLUMNS),
        ]
    )
    return (
        versions.filter(HAS_ID)
        .groupBy("transfer_id")
        .agg(*columns({**count_exprs, **latest_exprs}))
        .selectExpr(
            "transfer_id",
            "CASE WHEN n_scored = 0 THEN 'unscored' WHEN n_indexed = 0 THEN 'not_indexed' "
            f"WHEN {records_match} THEN 'agrees' ELSE 'differs' END AS finding",
            "n_indexed",
            "n_scored",
            "indexed.amount AS indexed_amount",
            "scored.amount AS scored_amount",
            "scored.band",
        )
    )
